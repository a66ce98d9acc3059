"""Synthetic log records: settings checks, level draws, random messages, pattern injection.

A generator run is one row of generator_runs plus its level likelihood ranges.
Records are made with ``spark.range`` and built-in expressions only; every value
of row ``id`` is drawn from (random_key, id, salt), so any partitioning, any batch
of a stream, and any re-run give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspan.functions.draws import pick, template_string, uniform
from logspan.functions.layout import render_line
from logspan.functions.patterns import DEFAULT_PATTERN

# Levels a likelihood range may yield (compared ignoring case).
GENERATOR_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
# Defaults for settings a run leaves NULL.
DEFAULTS = {
    "min_len": 10,
    "len_span": 50,
    "min_symbol": 32,
    "max_symbol": 126,
    "frequency": 0.05,
    "period_ms": 1000,
    "max_count": 0,
}
# Printable character codes a message may use.
SYMBOL_RANGE = (32, 126)
# Thread and logger names written into generated lines.
THREAD_PREFIX = "worker-pool-"
LOGGERS = ("app.Main$", "gen.Simulator$", "gen.RandomText", "util.Settings$", "svc.Dispatcher")

# Salts separating the independent draws of one record.
_SALT_LEVEL, _SALT_LENGTH, _SALT_INJECT, _SALT_THREAD, _SALT_LOGGER = 1, 2, 3, 4, 5
_SALT_CHARS = 1_000_000
_SALT_PATTERN = 10_000_000


def validate_level_ranges(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """run_id, ranges, valid, reason: missing ranges, bad levels, bad bounds and nested ranges make a run invalid."""
    distinct = ranges.dropDuplicates(["run_id", "level", "lo", "hi"])
    bad_level = ~F.upper(F.col("level")).isin(*GENERATOR_LEVELS)
    bad_bounds = (
        F.col("lo").isNull() | F.col("hi").isNull() | (F.col("lo") > F.col("hi")) | (F.col("lo") < 0) | (F.col("hi") > 1)
    )
    # A range is nested when another range of the run contains it.  Ranges are
    # sorted by (lo, hi desc); a range is inside an earlier one exactly when the
    # largest hi seen before it reaches its hi (the earlier range has lo <= this lo).
    # Rows with equal (lo, hi) are one range.  The ranges of a run are a short
    # configuration list, so one window per run is small.
    spans = distinct.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).dropDuplicates(["run_id", "lo", "hi"])
    w = Window.partitionBy("run_id").orderBy(F.col("lo").asc(), F.col("hi").desc())
    prior_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    nested = spans.withColumn("nested", F.coalesce(prior_hi >= F.col("hi"), F.lit(False)))
    nested_runs = nested.groupBy("run_id").agg(F.max(F.col("nested").cast("int")).alias("has_nested"))
    per_run = distinct.groupBy("run_id").agg(
        F.count_distinct(F.struct("lo", "hi")).alias("ranges"),
        F.max(bad_level.cast("int")).alias("has_bad_level"),
        F.max(bad_bounds.cast("int")).alias("has_bad_bounds"),
    )
    joined = runs.select("run_id").join(per_run, "run_id", "left").join(nested_runs, "run_id", "left")
    reason = (
        F.when(F.coalesce("ranges", F.lit(0)) == 0, F.lit("no_ranges"))
        .when(F.col("has_bad_level") == 1, F.lit("bad_level"))
        .when(F.col("has_bad_bounds") == 1, F.lit("bad_bounds"))
        .when(F.col("has_nested") == 1, F.lit("nested"))
    )
    return joined.select(
        "run_id",
        F.coalesce("ranges", F.lit(0)).cast("long").alias("ranges"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def validate_generator_runs(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each run's settings with defaults applied, whether it can be generated, and the first reason it cannot."""
    r = runs.select(
        "run_id",
        F.greatest(F.coalesce("min_len", F.lit(DEFAULTS["min_len"])), F.lit(10)).cast("int").alias("min_len"),
        F.coalesce("len_span", F.lit(DEFAULTS["len_span"])).cast("int").alias("len_span"),
        F.coalesce("min_symbol", F.lit(DEFAULTS["min_symbol"])).cast("int").alias("min_symbol"),
        F.coalesce("max_symbol", F.lit(DEFAULTS["max_symbol"])).cast("int").alias("max_symbol"),
        F.coalesce("frequency", F.lit(DEFAULTS["frequency"])).cast("double").alias("frequency"),
        F.coalesce("period_ms", F.lit(DEFAULTS["period_ms"])).cast("int").alias("period_ms"),
        F.coalesce("max_count", F.lit(DEFAULTS["max_count"])).cast("long").alias("max_count"),
    )
    lr = validate_level_ranges(runs, ranges).select("run_id", F.col("valid").alias("ranges_ok"))
    lo_sym, hi_sym = SYMBOL_RANGE
    reason = (
        F.when((F.col("frequency") < 0) | (F.col("frequency") > 1), F.lit("frequency"))
        .when(F.col("len_span") < 1, F.lit("len_span"))
        .when(
            (F.col("min_symbol") > F.col("max_symbol"))
            | (F.col("min_symbol") < lo_sym)
            | (F.col("max_symbol") > hi_sym)
            | (F.col("min_symbol") > hi_sym)
            | (F.col("max_symbol") < lo_sym),
            F.lit("symbols"),
        )
        .when(F.col("period_ms") < 1, F.lit("period"))
        .when(~F.coalesce("ranges_ok", F.lit(False)), F.lit("level_ranges"))
    )
    return r.join(lr, "run_id", "left").select(
        "run_id", "min_len", "len_span", "min_symbol", "max_symbol", "frequency", "period_ms", "max_count",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


@dataclass(frozen=True)
class RunSettings:
    """Resolved settings of one valid generator run."""

    run_id: int
    min_len: int
    len_span: int
    min_symbol: int
    max_symbol: int
    frequency: float
    period_ms: int
    max_count: int
    duration_minutes: int | None
    pattern: str
    random_key: int
    start_ts: object
    ranges: tuple[tuple[float, float, str], ...]


class GeneratorRunError(ValueError):
    """The run does not exist or its settings are invalid."""


def load_run(spark: SparkSession, runs: DataFrame, ranges: DataFrame, run_id: int) -> RunSettings:
    """Resolve and check one run (a single configuration row and its few ranges)."""
    checked = validate_generator_runs(runs, ranges).where(F.col("run_id") == run_id).collect()
    if not checked:
        raise GeneratorRunError(f"no generator run {run_id}")
    c = checked[0]
    if not c["valid"]:
        raise GeneratorRunError(f"generator run {run_id} is invalid: {c['reason']}")
    raw = runs.where(F.col("run_id") == run_id).collect()[0]
    rng = ranges.where(F.col("run_id") == run_id).dropDuplicates(["lo", "hi", "level"]).collect()
    spans = tuple(sorted((float(x["lo"]), float(x["hi"]), x["level"].upper()) for x in rng))
    return RunSettings(
        run_id=run_id,
        min_len=c["min_len"],
        len_span=c["len_span"],
        min_symbol=c["min_symbol"],
        max_symbol=c["max_symbol"],
        frequency=c["frequency"],
        period_ms=c["period_ms"],
        max_count=c["max_count"],
        duration_minutes=raw["duration_minutes"],
        pattern=raw["pattern"] or DEFAULT_PATTERN,
        # A run without a key still gets repeatable rows: its run id stands in.
        random_key=raw["random_key"] if raw["random_key"] is not None else run_id,
        start_ts=raw["start_ts"],
        ranges=spans,
    )


def level_for(u: Column, spans: tuple[tuple[float, float, str], ...]) -> Column:
    """Level of the first range (by lo, then hi) with lo <= u <= hi; INFO in a gap."""
    out = None
    for lo, hi, level in sorted(spans):
        cond = (u >= F.lit(lo)) & (u <= F.lit(hi))
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return F.lit("INFO") if out is None else out.otherwise(F.lit("INFO"))


def range_sets(runs: DataFrame, ranges: DataFrame) -> dict[int, tuple[tuple[float, float, str], ...]]:
    """Run id -> its distinct (lo, hi, LEVEL) ranges, for every run whose ranges are valid.

    Ranges are a short configuration list per run, so they are read to the driver
    and become literal CASE chains in the plans that draw levels.
    """
    valid = validate_level_ranges(runs, ranges).where("valid").select("run_id")
    rows = ranges.join(valid, "run_id", "inner").select("run_id", "lo", "hi", F.upper("level").alias("level")).collect()
    out: dict[int, set] = {}
    for r in rows:
        out.setdefault(r["run_id"], set()).add((float(r["lo"]), float(r["hi"]), r["level"]))
    return {k: tuple(sorted(v)) for k, v in out.items()}


def assign_levels(draws: DataFrame, spans_by_run: dict[int, tuple[tuple[float, float, str], ...]]) -> DataFrame:
    """run_id, u, level for draws (run_id, u) of the runs in ``spans_by_run``; other runs give no rows."""
    if not spans_by_run:
        return draws.where(F.lit(False)).select("run_id", "u", F.lit(None).cast("string").alias("level"))
    level = None
    for run_id, spans in sorted(spans_by_run.items()):
        cond = F.col("run_id") == F.lit(run_id)
        lv = level_for(F.col("u"), spans)
        level = F.when(cond, lv) if level is None else level.when(cond, lv)
    return draws.where(F.col("run_id").isin(list(spans_by_run))).select("run_id", "u", level.alias("level"))


def _key(run: RunSettings) -> Column:
    return F.lit(run.random_key).cast("long")


def message_halves(run: RunSettings, row_id: Column) -> tuple[Column, Column]:
    """The two random halves of a message: 1 + base div 2 characters each."""
    key = _key(run)
    base = F.lit(run.min_len) + pick(uniform(key, row_id, _SALT_LENGTH), run.len_span)
    half = (F.lit(1) + F.floor(base / 2)).cast("int")
    width = run.max_symbol - run.min_symbol + 1

    def chars(offset: int) -> Column:
        codes = F.transform(
            F.sequence(F.lit(1), half),
            lambda i: F.char(F.lit(run.min_symbol) + pick(uniform(key, row_id, F.lit(_SALT_CHARS + offset) + i), width)),
        )
        return F.array_join(codes, "")

    return chars(0), chars(100_000)


def random_messages(spark: SparkSession, run: RunSettings) -> DataFrame:
    """id, message for ids 0 .. max_count - 1 (no pattern)."""
    ids = spark.range(run.max_count)
    first, second = message_halves(run, F.col("id"))
    return ids.select("id", F.concat(first, second).alias("message"))


def instance_for(run: RunSettings, row_id: Column) -> Column:
    """The injected instance of a record, NULL when the record gets none."""
    inject = uniform(_key(run), row_id, _SALT_INJECT) < F.lit(run.frequency)
    return F.when(inject, template_string(run.pattern, _key(run), row_id, _SALT_PATTERN))


def inject_pattern(spark: SparkSession, run: RunSettings) -> DataFrame:
    """id, instance, message: the halves with the instance (if any) between them."""
    ids = spark.range(run.max_count)
    first, second = message_halves(run, F.col("id"))
    inst = instance_for(run, F.col("id"))
    return ids.select("id", inst.alias("instance"), first.alias("_a"), second.alias("_b")).select(
        "id", "instance", F.concat("_a", F.coalesce("instance", F.lit("")), "_b").alias("message")
    )


def records_for_ids(ids: DataFrame, run: RunSettings) -> DataFrame:
    """Full records for a frame of ``id`` values: id, ts, thread, level, logger, message, line."""
    key = _key(run)
    row_id = F.col("id")
    first, second = message_halves(run, row_id)
    inst = instance_for(run, row_id)
    loggers = F.array(*[F.lit(x) for x in LOGGERS])
    ts = F.timestamp_add("MILLISECOND", row_id * F.lit(run.period_ms), F.lit(run.start_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
    rec = ids.select(
        "id",
        ts.alias("ts"),
        F.concat(F.lit(THREAD_PREFIX), (F.lit(10) + pick(uniform(key, row_id, _SALT_THREAD), 18)).cast("string")).alias("thread"),
        level_for(uniform(key, row_id, _SALT_LEVEL), run.ranges).alias("level"),
        F.element_at(loggers, pick(uniform(key, row_id, _SALT_LOGGER), len(LOGGERS)) + 1).alias("logger"),
        F.concat(first, F.coalesce(inst, F.lit("")), second).alias("message"),
    )
    return rec.withColumn("line", render_line("ts", "thread", "level", "logger", "message", "short"))


def generate_logs(spark: SparkSession, run: RunSettings) -> DataFrame:
    """Exactly max_count records, id 0 .. max_count - 1."""
    if run.max_count <= 0:
        raise GeneratorRunError(f"generator run {run.run_id} has no record count; stream it for its duration instead")
    return records_for_ids(spark.range(run.max_count), run)
