"""The corpus operators applied to whole tables, each a function of a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.llm.bpe import encode_documents
from logspan.llm.exact_dedup import exact_duplicates
from logspan.llm.ngram_join import near_duplicate_groups
from logspan.llm.packing import pack_documents
from logspan.llm.personal_data import find_personal_data, train_tagger
from logspan.llm.quality_classifier import fit_quality, labelled_features, score_quality
from logspan.llm.quality_rules import judge_quality, text_rules
from logspan.llm.repeated_passages import remove_repeated_passages
from logspan.llm.secret_scan import COMMON_SECRETS, find_secrets
from logspan.llm.storage import materialise, read_table
from logspan.llm.text_stats import with_text_stats
from logspan.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls

SITE_RULES = (
    UrlRule("net/", BLOCK),
    UrlRule("example.net/en/", ALLOW),
    UrlRule("example.com/de/", BLOCK),
    UrlRule("org/fr/", ALLOW),
)
GOOD_SCORE = 0.7
SEQUENCE_CHARS = 8192


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict under the site rules."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the newest (largest id) document of the same text, which stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def weak_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and its verdict by voting rules.

    Documents under 20 words, or with over 30 % of their words in repeated
    passages, fail outright.
    """
    stats = materialise(with_text_stats(read_table(spark, tables_dir, "documents")), "text-stats")
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judge_quality(stats, text_rules()).select(
        F.col("id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("accepted")).alias("kept"),
        "quality",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's calibrated quality score; a fixed quarter of the ids is held out from learning."""
    stats = materialise(with_text_stats(read_table(spark, tables_dir, "documents")), "text-stats")
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    table = materialise(labelled_features(stats, labels.where(~held_out)), "labelled-features")
    scored = score_quality(stats, fit_quality(table))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: at least 85 % of four-word shingles shared, link by link."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    return encode_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's spans of personal data."""
    return find_personal_data(read_table(spark, tables_dir, "documents"), train_tagger())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes when packed into sequences of 8,192 characters.

    Texts that are equal but for case and white space are one duplicate cluster.
    """
    text = F.coalesce("text", F.lit(""))
    cluster = F.xxhash64(F.regexp_replace(F.lower(text), r"\s+", " "))
    return pack_documents(read_table(spark, tables_dir, "documents"), SEQUENCE_CHARS, F.length(text), F.col("source"), cluster)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"), with_kept=False)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: how many of each common kind, a digest of these, and all of them as ``kind:start:end``."""
    common = [rule.kind for rule in COMMON_SECRETS]
    rows = find_secrets(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        *[F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(_spelled(_of_kinds(common)), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
    )


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(kinds))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
