"""Jobs over the table of received log lines, each a function of (spark, tables_dir).

``tables_dir`` is the folder holding the Parquet tables (log_lines, interval_sets,
report_settings, ...).  Each job reads only the tables it needs, with declared
schemas, and returns a lazy DataFrame; nothing is collected to the driver except
the one-row validation of an interval set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.functions.patterns import DEFAULT_PATTERN, pattern_instances
from logspan.functions.text import DEFAULT_LEVEL_REGEX, ERROR_REGEX, shard_day
from logspan.operators import intervals as iv
from logspan.operators import lines as ln
from logspan.operators import quality as q
from logspan.operators import reports as rp
from logspan.sources.tables import read_table, spread


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "log_lines"))


def _set(spark: SparkSession, tables_dir: str, name: str) -> iv.IntervalSet:
    return iv.load_interval_set(read_table(spark, tables_dir, "interval_sets"), name)


# ---- line-level operators -------------------------------------------------


def tokenize_lines(spark: SparkSession, tables_dir: str, delimiter: str = " ") -> DataFrame:
    """Tokens of every line, split on ``delimiter`` with trailing empty tokens dropped."""
    return ln.tokenized(_lines(spark, tables_dir), delimiter)


def extract_levels(spark: SparkSession, tables_dir: str, level_regex: str = DEFAULT_LEVEL_REGEX) -> DataFrame:
    """One row per token holding a level match."""
    return ln.extract_levels(_lines(spark, tables_dir), level_regex)


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last token of every line."""
    return ln.extract_payload(_lines(spark, tables_dir))


def filter_errors(spark: SparkSession, tables_dir: str, error_regex: str = ERROR_REGEX) -> DataFrame:
    """One row per token holding an error match, with the line's payload."""
    return ln.filter_errors(_lines(spark, tables_dir), error_regex)


def parse_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First token of every line and its time of day in nanoseconds."""
    return ln.time_of_day(_lines(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into time, thread, level field, logger and message."""
    return ln.parse_lines(_lines(spark, tables_dir))


def pattern_instances_job(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per pattern instance in each line's payload, numbered left to right."""
    pays = ln.extract_payload(_lines(spark, tables_dir))
    found = pays.select(*ln.LINE_KEY, F.posexplode(pattern_instances("payload", pattern)).alias("pos", "instance"))
    return found.select(*ln.LINE_KEY, (F.col("pos") + 1).cast("int").alias("instance_no"), "instance")


# ---- intervals -------------------------------------------------------------


def interval_table(spark: SparkSession, tables_dir: str, set_name: str = "seconds") -> DataFrame:
    """Typed lookup of one interval set."""
    return _set(spark, tables_dir, set_name).table


def format_interval_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label 'start - end' of every interval whose bounds parse."""
    return iv.interval_labels(read_table(spark, tables_dir, "interval_sets"))


def validate_interval_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured interval with its parsed bounds and first problem."""
    return iv.validate_interval_sets(read_table(spark, tables_dir, "interval_sets"))


def assign_interval(spark: SparkSession, tables_dir: str, set_name: str = "day_parts") -> DataFrame:
    """Each line with the lowest-ordinal interval holding its time."""
    ivs = _set(spark, tables_dir, set_name)
    parts = ln.line_parts(_lines(spark, tables_dir), keep=ln.LINE_KEY)
    placed = iv.assign(parts.select(*ln.LINE_KEY, "tod_ns"), ivs)
    return placed.select(*ln.LINE_KEY, "ordinal", "interval_label")


def filter_in_intervals(spark: SparkSession, tables_dir: str, set_name: str = "day_parts") -> DataFrame:
    """Lines whose time lies strictly inside at least one interval, each once."""
    ivs = _set(spark, tables_dir, set_name)
    parts = ln.line_parts(_lines(spark, tables_dir), keep=(*ln.LINE_KEY, "line"))
    kept = iv.keep_in_intervals(parts.select(*ln.LINE_KEY, "line", "tod_ns"), ivs)
    return kept.select(*ln.LINE_KEY, "line")


def interval_coverage(spark: SparkSession, tables_dir: str, set_name: str = "day_parts") -> DataFrame:
    """Rows each interval receives and loses to an earlier overlap, plus rows in none."""
    ivs = _set(spark, tables_dir, set_name)
    parts = ln.line_parts(_lines(spark, tables_dir))
    return iv.coverage(parts.select("tod_ns"), ivs)


# ---- reports over the table ------------------------------------------------


def level_counts_by_interval(
    spark: SparkSession, tables_dir: str, set_name: str = "seconds", level_regex: str = DEFAULT_LEVEL_REGEX
) -> DataFrame:
    """Hits and sorted payloads per interval and level."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.level_counts_by_interval(_lines(spark, tables_dir), ivs, level_regex)


def level_counts_half_open_intervals(
    spark: SparkSession, tables_dir: str, set_name: str = "seconds", closed: str = "left"
) -> DataFrame:
    """Per-interval report where an interval includes its start ('left') or both bounds ('both')."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.level_counts_by_interval(_lines(spark, tables_dir), ivs, closed=closed)


def minute_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per minute of the day and level, without payload lists."""
    ivs = _set(spark, tables_dir, "minutes")
    return rp.level_counts_by_interval(_lines(spark, tables_dir), ivs, payloads=False)


def collect_payloads(spark: SparkSession, tables_dir: str, set_name: str = "seconds", separator: str = ",") -> DataFrame:
    """Each interval-and-level group's sorted payloads joined by ``separator``."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.collect_payloads(rp.level_counts_by_interval(_lines(spark, tables_dir), ivs), separator)


def sort_report(spark: SparkSession, tables_dir: str, set_name: str = "hours") -> DataFrame:
    """The per-interval report ordered by label then level, with each row's position."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.sort_report(rp.level_counts_by_interval(_lines(spark, tables_dir), ivs, payloads=False))


def error_counts_by_interval(spark: SparkSession, tables_dir: str, set_name: str = "error_spans") -> DataFrame:
    """Error hits and sorted payloads per interval."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.error_counts_by_interval(_lines(spark, tables_dir), ivs)


def rank_error_intervals(spark: SparkSession, tables_dir: str, set_name: str = "error_spans") -> DataFrame:
    """Per-interval error counts ranked from most to fewest."""
    return rp.rank_by_count(error_counts_by_interval(spark, tables_dir, set_name))


def top_error_minutes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` minutes of the day with the most error hits."""
    ivs = _set(spark, tables_dir, "minutes")
    counts = rp.error_counts_by_interval(_lines(spark, tables_dir), ivs, payloads=False)
    return rp.rank_by_count(counts).where(F.col("rank") <= k).select("rank", "n", "interval_label")


def daily_error_counts_by_interval(spark: SparkSession, tables_dir: str, set_name: str = "hours") -> DataFrame:
    """Error hits per log day (from the shard name) and interval."""
    ivs = _set(spark, tables_dir, set_name)
    lines = ln.derive(_lines(spark, tables_dir), ("line",), shard_day("shard").alias("day")).where(F.col("day").isNotNull())
    hits = rp.interval_hits(lines, ivs, ERROR_REGEX, keep=("day",))
    return hits.groupBy("day", "interval_label").agg(F.count(F.lit(1)).alias("n"))


def level_counts(spark: SparkSession, tables_dir: str, level_regex: str = DEFAULT_LEVEL_REGEX) -> DataFrame:
    """Hits per level over every line."""
    return rp.level_counts(_lines(spark, tables_dir), level_regex)


def max_payload_length(spark: SparkSession, tables_dir: str, level_regex: str = DEFAULT_LEVEL_REGEX) -> DataFrame:
    """Longest payload per level."""
    return rp.max_payload_length(_lines(spark, tables_dir), level_regex)


def level_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per writing host and level, with the host's share of each level."""
    return rp.level_counts_by_source(_lines(spark, tables_dir))


def level_totals_by_day_frame(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """[by columns,] day, level, n: hits per log day (from the shard name) and level; shards without a date are dropped."""
    dated = ln.derive(lines, by, shard_day("shard").alias("day"), F.col("line").alias("line")).where(
        F.col("day").isNotNull()
    )
    parts = ln.line_parts(dated, keep=(*by, "day"), with_time=False)
    return ln.explode_levels(parts).groupBy(*by, "day", "level").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_payloads_by_level(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payloads per level (HyperLogLog++, relative standard deviation ``rsd``)."""
    parts = ln.line_parts(_lines(spark, tables_dir), with_time=False)
    hits = ln.explode_levels(parts)
    return hits.groupBy("level").agg(F.approx_count_distinct("payload", rsd).cast("double").alias("distinct_payloads"))


def approx_payload_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of payload length per level (rank error at most 1/accuracy)."""
    parts = ln.line_parts(_lines(spark, tables_dir), with_time=False)
    hits = ln.explode_levels(parts.withColumn("len", F.length("payload"))).where(F.col("len").isNotNull())
    qs = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return hits.groupBy("level").agg(qs.alias("q")).select(
        "level",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# ---- patterns ----------------------------------------------------------------


def interval_pattern_report(
    spark: SparkSession, tables_dir: str, set_name: str = "error_spans", pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Per interval and level: hits whose payload holds a pattern instance, and the instances."""
    ivs = _set(spark, tables_dir, set_name)
    return rp.interval_pattern_report(_lines(spark, tables_dir), ivs, pattern)


def error_interval_pattern_ranking(
    spark: SparkSession, tables_dir: str, set_name: str = "error_spans", pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Intervals ranked by error hits whose payload holds a pattern instance."""
    ivs = _set(spark, tables_dir, set_name)
    report = rp.interval_pattern_report(_lines(spark, tables_dir), ivs, pattern, ERROR_REGEX, by_level=False)
    return rp.rank_by_count(report)


def longest_pattern_instance(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per level: longest pattern instance among its hits and the longest payload holding one that long."""
    return rp.longest_pattern_instance(_lines(spark, tables_dir), pattern)


def pattern_distribution_report(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per log day and level: hits, hits whose payload holds an instance, and instances."""
    lines = ln.derive(_lines(spark, tables_dir), ("line",), shard_day("shard").alias("day")).where(F.col("day").isNotNull())
    hits = rp.pattern_hits(lines, pattern, keep=("day",))
    k = F.size("instances")
    return hits.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(k > 0).cast("long").alias("matching"),
        F.sum(k).cast("long").alias("instances"),
    )


# ---- quality -----------------------------------------------------------------


def level_counts_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per level field as written in the line."""
    return q.level_counts_by_field(_lines(spark, tables_dir))


def message_length_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest full message per level hit."""
    return q.message_length_by_level(_lines(spark, tables_dir))


def multi_level_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose hit levels disagree with their level field."""
    return q.multi_level_lines(_lines(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard lines delivered more than once."""
    return q.duplicate_deliveries(_lines(spark, tables_dir))


def shard_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery summary row per shard."""
    return q.shard_profile(_lines(spark, tables_dir))


def late_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards with rows received more than a day after their log time."""
    return q.late_shards(_lines(spark, tables_dir))


# ---- saved reports and written outputs -------------------------------------------


def scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved 'label,n,rest' report rows read back as label, integer count and the rest."""
    from logspan.sources.reports import parse_report_rows

    return parse_report_rows(read_table(spark, tables_dir, "report_lines"))


def saved_report_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank each saved report's valid rows by count, descending (ties by row_no); invalid rows set aside.

    Writes out_dir/ranked (count first) and out_dir/rejected; returns the ranked rows.
    """
    from pyspark.sql import Window

    from logspan.sources.reports import parse_report_rows
    from logspan.workspace import fresh_dir

    out_dir = out_dir or fresh_dir(spark, "saved-report-ranking")
    parsed = parse_report_rows(read_table(spark, tables_dir, "report_lines"))
    valid = parsed.where(F.col("n").isNotNull())
    # One saved report holds one row per configured interval, so a window per report is bounded.
    w = Window.partitionBy("report_id").orderBy(F.col("n").desc(), F.col("row_no").asc())
    ranked = valid.select(
        "n", "report_id", F.row_number().over(w).cast("long").alias("rank"), "interval_label", "payload_text"
    )
    ranked.write.mode("errorifexists").parquet(f"{out_dir}/ranked")
    rejected = read_table(spark, tables_dir, "report_lines").dropDuplicates(["report_id", "row_no"]).join(
        valid.select("report_id", "row_no"), ["report_id", "row_no"], "left_anti"
    )
    rejected.select("report_id", "row_no", "line").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/ranked").select("report_id", "rank", "n", "interval_label", "payload_text")


def sink_report(
    spark: SparkSession, tables_dir: str, set_name: str = "seconds", separator: str = ",", out_dir: str | None = None
) -> DataFrame:
    """Write the per-interval report as one quoted delimited file and return it read back.

    The report replaces an earlier one in ``out_dir``.
    """
    from logspan.sources.reports import current_report, replace_report
    from logspan.workspace import fresh_dir

    out_dir = out_dir or fresh_dir(spark, "report-file")
    ivs = _set(spark, tables_dir, set_name)
    report = rp.level_counts_by_interval(_lines(spark, tables_dir), ivs)
    replace_report(report, out_dir, ["interval_label", "level"], separator)
    schema = "interval_label string, level string, n long, payloads_text string"
    return current_report(spark, out_dir, schema, separator)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows the reports cannot use, with the first failing reason; written to out_dir with counts per reason."""
    from logspan.workspace import fresh_dir

    out_dir = out_dir or fresh_dir(spark, "quarantine")
    bad = q.quarantine_bad_lines(_lines(spark, tables_dir))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/lines")
    kept = spark.read.parquet(f"{out_dir}/lines")
    kept.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{out_dir}/counts")
    return kept


def level_totals_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hits per log day and level, written partitioned by day and returned read back."""
    from logspan.workspace import fresh_dir

    out_dir = out_dir or fresh_dir(spark, "level-totals-by-day")
    level_totals_by_day_frame(_lines(spark, tables_dir)).write.mode("errorifexists").partitionBy("day").parquet(out_dir)
    return spark.read.schema("level string, n long, day date").parquet(out_dir).select("day", "level", "n")


def shard_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing line numbers per shard, to ask for re-delivery."""
    return q.shard_line_gaps(_lines(spark, tables_dir))


def hourly_error_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per writing host and hour of day: lines, error hits and their share."""
    return q.hourly_error_share_by_source(_lines(spark, tables_dir))
