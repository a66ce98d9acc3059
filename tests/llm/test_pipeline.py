"""The filter stages of the corpus pipeline on rows with repeated and missing identifiers, and on unlabelled documents."""

from pyspark.sql import functions as F

from corpus_pipeline import distinct_texts, good_quality, one_of_each_group

SCHEMA = "doc_id long, text string"


def _rows(docs):
    return sorted(map(tuple, docs.collect()), key=str)


def test_duplicates_are_judged_by_row(spark):
    base, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, base), (1, other), (2, base), (3, "c"), (3, "c"), (None, base), (None, "d"), (None, "d")]
    assert _rows(distinct_texts(spark, spark.createDataFrame(rows, SCHEMA), "")) == sorted([(1, base), (1, other), (3, "c"), (None, "d")], key=str)
    rows = [(1, base), (2, base + " end"), (2, other), (2, other), (None, base + " stop"), (None, third)]
    assert _rows(one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")) == sorted([(1, base), (2, other), (None, third)], key=str)


def test_columns_with_clashing_and_odd_names(spark, sf001):
    docs = spark.createDataFrame([(1, "a b", "x", 2.5), (2, "a b", "y", None), (3, "c", None, 0.5)], "doc_id long, text string, row string, `stays or not` double")
    for stage in (distinct_texts, one_of_each_group):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and _rows(kept) == _rows(docs.where("doc_id <> 2"))
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit("x").alias("row"), F.lit(0.5).alias("stays or not"))
    kept = good_quality(spark, texts, sf001)
    assert kept.columns == texts.columns and kept.where("row = 'x' and `stays or not` = 0.5").count() == kept.count() > 0


def test_quality_of_unlabelled_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = _rows(good_quality(spark, docs, sf001).select("text"))
    assert 0 < len(kept) < docs.count()
    for new_id in (F.lit(None), F.lit(-1), -1 - F.col("doc_id")):  # missing, repeated and unknown identifiers
        assert _rows(good_quality(spark, docs.withColumn("doc_id", new_id.cast("long")), sf001).select("text")) == kept
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert good_quality(spark, docs, str(tmp_path)).count() == docs.count()
