"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before kept, and the folder
of tables; all but the last return documents with the columns of the input.
``run`` writes every stage's result to shared storage and reads it back for the
next, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.llm.exact_dedup import exact_duplicates
from logspan.llm.ngram_join import near_duplicate_groups
from logspan.llm.packing import pack_documents
from logspan.llm.personal_data import mask_personal_data, train_tagger
from logspan.llm.quality_classifier import fit_quality, keep_good, labelled_features
from logspan.llm.storage import materialise, read_table
from logspan.llm.text_stats import with_text_stats

GOOD_SCORE = 0.7
SEQUENCE_CHARS = 8192


def _staying(docs: DataFrame, row: Column, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``judged (row, stays)``; of those with the same ``row``, one.

    ``row`` hashes the identifier and the text, so identifiers may repeat or be NULL.
    """
    key = "row".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any column of the input, so unlike all
    odd = judged.groupBy(F.col("row").alias(key)).agg(F.first("stays").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1")
    odd = materialise(odd, "judged-rows")
    repeated = materialise(odd.where("stays").select(key), "repeated-rows")
    keyed = docs.withColumn(key, row)
    once = keyed.join(repeated, key, "left_semi").dropDuplicates([key])
    return keyed.join(odd.select(key), key, "left_anti").union(once).drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on all labelled ones of ``tables_dir``, scores at 0.7 or more.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    known = with_text_stats(read_table(spark, tables_dir, "documents"))
    labelled = materialise(labelled_features(known, labels.where("label is not null")), "labelled-features")
    if labelled.isEmpty():
        return docs
    return keep_good(docs, fit_quality(labelled), GOOD_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    judged = exact_duplicates(docs).select(F.xxhash64("text_sha256", "doc_id").alias("row"), F.col("kept").alias("stays"))
    return _staying(docs, F.xxhash64(digest, F.col("doc_id").cast("long")), judged)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates (80 % of five-word shingles shared), the document with the smallest id."""
    row = F.xxhash64(F.col("doc_id").cast("long"), "text")
    rows = docs.select(row.alias("row"), "doc_id", "text")
    groups = materialise(near_duplicate_groups(rows, id_col="row").select("row", "component_id"), "row-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    named = groups.join(rows.select("row", "doc_id").distinct(), "row")
    first = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row", F.lit(True).alias("stays"))
    return _staying(docs, row, groups.join(first, "row", "left").select("row", F.coalesce("stays", F.lit(False)).alias("stays")))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs, train_tagger())
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every document goes in sequences of 8,192 characters that never hold one source twice."""
    return pack_documents(docs, SEQUENCE_CHARS, F.length("text"), F.col("source"), F.xxhash64("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", one_of_each_group),
    ("personal data", without_personal_data),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
