"""The whole report jobs: settings in, text shards read, one report file out.

A report is configured by one row of the report_settings table: its kind, the
level regex searched in every token, the regex splitting a line into tokens, the
separator of the written file, the interval set, and an optional pattern.  Jobs
read every shard below a folder, or ``lines`` that were read from it before.  Every
job checks its settings and interval bounds before any line is read, computes
the report from every line of every shard below the input folder, writes it as
one quoted delimited file, and returns the report rows (read back from the
Parquet copy it keeps beside the file, so the returned rows are the written ones
and the lines are not scanned twice).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspan.functions.times import parse_time_of_day
from logspan.functions.text import first_token, tokenize
from logspan.operators import intervals as iv
from logspan.operators import reports as rp
from logspan.sources.reports import write_ragged, write_report
from logspan.sources.tables import read_table
from logspan.sources.text_shards import read_lines, scan_log_lines
from logspan.workspace import fresh_dir

REPORT_KINDS = ("by_interval", "error_ranking", "level_totals", "max_length")


class ReportSettingsError(ValueError):
    """A report name is unknown or its settings cannot drive a job."""


class StrictModeError(ValueError):
    """Strict mode found lines whose time cannot be read."""


@dataclass(frozen=True)
class ReportSettings:
    report_name: str
    kind: str
    level_regex: str
    line_delimiter: str
    csv_delimiter: str
    interval_set: str | None
    pattern: str | None


def load_settings(spark: SparkSession, tables_dir: str, report_name: str) -> ReportSettings:
    """The settings row of one report (the settings table is small configuration)."""
    rows = read_table(spark, tables_dir, "report_settings").where(F.col("report_name") == report_name).collect()
    if not rows:
        raise ReportSettingsError(f"no report named {report_name!r} in report_settings")
    settings = settings_from_row(rows[0].asDict())
    for name in ("level_regex", "line_delimiter", "pattern"):
        try:
            spark.sparkContext._jvm.java.util.regex.Pattern.compile(getattr(settings, name) or "")
        except PySparkException as err:
            raise ReportSettingsError(f"report {report_name!r} has a {name} that cannot be read: {err}") from err
    return settings


def settings_from_row(row: dict) -> ReportSettings:
    s = ReportSettings(**{k: row.get(k) for k in ReportSettings.__dataclass_fields__})
    if s.kind not in REPORT_KINDS:
        raise ReportSettingsError(f"report {s.report_name!r} has unknown kind {s.kind!r}")
    if not s.level_regex or not s.line_delimiter or not s.csv_delimiter:
        raise ReportSettingsError(f"report {s.report_name!r} lacks a regex, delimiter or separator")
    return s


def _interval_set(spark: SparkSession, tables_dir: str, s: ReportSettings) -> iv.IntervalSet:
    if not s.interval_set:
        raise iv.IntervalSetError(f"report {s.report_name!r} needs an interval set and names none")
    return iv.load_interval_set(read_table(spark, tables_dir, "interval_sets"), s.interval_set)


def _kept_lines(spark: SparkSession, shards_dir: str) -> DataFrame:
    """The lines of every shard, from one Parquet copy in the session's shared folder."""
    folder = fresh_dir(spark, "report-lines")
    lines = read_lines(spark, shards_dir)
    lines.write.parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


REPORT_STYLES = ("quoted", "ragged")


def _finish(
    spark: SparkSession, rows: DataFrame, out_dir: str, order_by: list[str], separator: str, style: str = "quoted"
) -> DataFrame:
    """Keep the rows as Parquet, write the single report file from them, return them.

    ``style`` 'quoted' writes CSV that reads back exactly; 'ragged' writes the
    original unquoted shape (fields and list items joined by the separator).
    """
    if style not in REPORT_STYLES:
        raise ReportSettingsError(f"style must be one of {REPORT_STYLES}, not {style!r}")
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    kept = spark.read.parquet(f"{out_dir}/rows")
    if style == "quoted":
        write_report(kept, f"{out_dir}/report", order_by, separator)
    else:
        write_ragged(kept, f"{out_dir}/report", order_by, separator)
    return kept


def check_times(lines: DataFrame, delimiter: str) -> None:
    """Raise StrictModeError with the count of lines whose first token is no clock time, naming one."""
    bad = parse_time_of_day(first_token(tokenize("line", delimiter))).isNull()
    stats = lines.agg(
        F.count_if(bad).alias("bad"),
        F.min_by(F.struct("shard", "line_no"), F.when(bad, F.struct("shard", "line_no"))).alias("example"),
    ).collect()[0]
    if stats["bad"]:
        ex = stats["example"]
        raise StrictModeError(
            f"{stats['bad']} line(s) have a time that cannot be read, e.g. shard {ex['shard']!r} line {ex['line_no']}"
        )


def interval_level_report(
    spark: SparkSession,
    shards_dir: str,
    tables_dir: str,
    report_name: str = "interval_levels",
    out_dir: str | None = None,
    strict: bool = False,
    style: str = "quoted",
    from_fields: bool = False,
    lines: DataFrame | None = None,
) -> DataFrame:
    """interval_label, level, n, payloads for a by_interval report; written to ``out_dir``/report.

    With ``from_fields``, a line counts once, under the level it was written with,
    and its whole message is listed.
    With ``strict``, every line's time must parse or the job fails before writing.
    ``style`` chooses quoted CSV or the original ragged rows.
    """
    s = load_settings(spark, tables_dir, report_name)
    ivs = _interval_set(spark, tables_dir, s)
    out_dir = out_dir or fresh_dir(spark, f"report-{report_name}")
    if strict:
        scanned = scan_log_lines(spark, shards_dir)
        check_times(scanned, s.line_delimiter)
        lines = scanned.select("line")
    elif lines is None:
        lines = read_lines(spark, shards_dir)
    rows = rp.level_counts_by_interval(lines, ivs, s.level_regex, s.line_delimiter, from_fields=from_fields)
    return _finish(spark, rows, out_dir, ["interval_label", "level"], s.csv_delimiter, style)


def interval_pattern_job(
    spark: SparkSession, shards_dir: str, tables_dir: str, report_name: str, out_dir: str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """interval_label, level, n, instances for a by_interval report with a pattern."""
    s = load_settings(spark, tables_dir, report_name)
    ivs = _interval_set(spark, tables_dir, s)
    out_dir = out_dir or fresh_dir(spark, f"report-{report_name}")
    lines = read_lines(spark, shards_dir) if lines is None else lines
    rows = rp.interval_pattern_report(lines, ivs, s.pattern, s.level_regex, s.line_delimiter)
    return _finish(spark, rows, out_dir, ["interval_label", "level"], s.csv_delimiter)


def error_interval_ranking_report(
    spark: SparkSession,
    shards_dir: str,
    tables_dir: str,
    report_name: str = "error_spans",
    out_dir: str | None = None,
    from_fields: bool = False,
    lines: DataFrame | None = None,
) -> DataFrame:
    """rank, n, interval_label, payloads: stage one writes per-interval counts, stage two ranks them.

    Stage two reads stage one's written rows, so it runs only after stage one succeeded.
    """
    s = load_settings(spark, tables_dir, report_name)
    ivs = _interval_set(spark, tables_dir, s)
    out_dir = out_dir or fresh_dir(spark, f"report-{report_name}")
    lines = read_lines(spark, shards_dir) if lines is None else lines
    stage_one = rp.error_counts_by_interval(lines, ivs, s.level_regex, s.line_delimiter, from_fields=from_fields)
    counts = _finish(spark, stage_one, f"{out_dir}/stage1", ["interval_label"], s.csv_delimiter)
    ranked = rp.rank_by_count(counts)
    return _finish(spark, ranked, f"{out_dir}/ranked", ["rank"], s.csv_delimiter)


def level_totals_report(
    spark: SparkSession,
    shards_dir: str,
    tables_dir: str,
    report_name: str = "level_totals",
    out_dir: str | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """level, n over every line of every shard; one report file ordered by level text."""
    s = load_settings(spark, tables_dir, report_name)
    out_dir = out_dir or fresh_dir(spark, f"report-{report_name}")
    lines = read_lines(spark, shards_dir) if lines is None else lines
    rows = rp.level_counts(lines, s.level_regex, s.line_delimiter)
    return _finish(spark, rows, out_dir, ["level"], s.csv_delimiter)


def longest_payload_report(
    spark: SparkSession,
    shards_dir: str,
    tables_dir: str,
    report_name: str = "longest_payload",
    out_dir: str | None = None,
    from_fields: bool = False,
    lines: DataFrame | None = None,
) -> DataFrame:
    """level, max_len over every line (or level, instance_len, payload_len when a pattern is set)."""
    s = load_settings(spark, tables_dir, report_name)
    out_dir = out_dir or fresh_dir(spark, f"report-{report_name}")
    lines = read_lines(spark, shards_dir) if lines is None else lines
    if s.pattern:
        rows = rp.longest_pattern_instance(lines, s.pattern, s.level_regex, s.line_delimiter)
    else:
        rows = rp.max_payload_length(lines, s.level_regex, s.line_delimiter, from_fields=from_fields)
    return _finish(spark, rows, out_dir, ["level"], s.csv_delimiter)


def configured_report_run(spark: SparkSession, shards_dir: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every configured report into out_dir/<report_name>; one status row per report.

    The shards, often very many small files, are read once for all reports.

    A report whose interval set is missing, absent or has an unreadable bound, or
    that Spark cannot run (a level regex that does not compile), is
    'failed' with its reason, writes nothing, and does not stop the others.
    """
    out_dir = out_dir or fresh_dir(spark, "configured-reports")
    settings = read_table(spark, tables_dir, "report_settings").orderBy("report_name").collect()
    lines = _kept_lines(spark, shards_dir)
    status = []
    for row in settings:
        name = row["report_name"]
        target = f"{out_dir}/{name}"
        try:
            s = settings_from_row(row.asDict())
            if s.kind == "by_interval" and s.pattern:
                result = interval_pattern_job(spark, shards_dir, tables_dir, name, target, lines=lines)
            elif s.kind == "by_interval":
                result = interval_level_report(spark, shards_dir, tables_dir, name, target, lines=lines)
            elif s.kind == "error_ranking":
                result = error_interval_ranking_report(spark, shards_dir, tables_dir, name, target, lines=lines)
            elif s.kind == "level_totals":
                result = level_totals_report(spark, shards_dir, tables_dir, name, target, lines=lines)
            else:
                result = longest_payload_report(spark, shards_dir, tables_dir, name, target, lines=lines)
            status.append((name, "ok", int(result.count()), None))
        except (iv.IntervalSetError, ReportSettingsError, PySparkException) as err:
            status.append((name, "failed", None, str(err)))
    schema = "report_name string, status string, report_rows bigint, reason string"
    frame = spark.createDataFrame(status, schema)
    frame.write.mode("errorifexists").parquet(f"{out_dir}/_status")
    return spark.read.parquet(f"{out_dir}/_status").select("report_name", "status", "report_rows")
