"""A quality classifier over document statistics: kernel ridge regression by random features.

Random Fourier features stand in for a Gaussian kernel over the standardised
statistics, so the regression is linear in a fixed number of features.  Every task
adds up its share of the normal equations, the shares are summed in two further
steps, and one fixed-size system is solved.  Isotonic regression then turns raw
scores into probabilities.

Only matrices of a fixed size and score histograms reach the driver, so all
labelled rows are used, however many there are.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.llm.text_blocks import text_blocks
from logspan.llm.text_stats import block_stats

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = 256
RIDGE = 1e-3
BINS = 2000
_SUMS = "slot long, sums binary"


def _ratios(count: Callable, log, log1p, sqrt, at_least_one: Callable) -> list:
    """Ratios and sizes from the counts of ``text_stats``, defined for empty texts too.

    Counts and functions are those of Spark columns or of NumPy arrays.
    """
    words, chars, lines = (at_least_one(count(c)) for c in ("n_words", "word_chars", "n_lines"))
    return [
        log1p(count("n_words")),
        count("word_chars") / words,
        sqrt(count("n_symbols") / chars),
        sqrt(count("n_upper") / chars),
        sqrt(count("n_digits") / chars),
        sqrt(count("n_punctuation") / words),
        sqrt(count("n_exclamations") / words),
        count("n_dup_lines") / lines,
        sqrt(count("n_repeat_words") / words),
        log(at_least_one(count("n_distinct_words")) / sqrt(words)),
        count("n_distinct_words") / words,
        log1p(count("max_word_bytes")),
    ]


def quality_features() -> list[Column]:
    """What the classifier reads, as columns over a table of counts."""
    return _ratios(F.col, F.log, F.log1p, F.sqrt, lambda c: F.greatest(c, F.lit(1)))


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random directions, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant."""
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(x))))

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.expand(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality."""
        return np.interp(self.raw(features), *self.curve)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares, by pooling neighbours."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _total(parts: DataFrame) -> np.ndarray | None:
    """The sum of all arrays in ``parts``: to 1,024 slots, then 32, then on the driver."""

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slot": [key[0]], "sums": [sum(np.frombuffer(x) for x in frame["sums"]).tobytes()]})

    for width in (1024, 32):
        parts = parts.groupBy((F.col("slot") % width).alias("slot")).applyInPandas(add, _SUMS)
    rows = parts.collect()
    return sum(np.frombuffer(row["sums"]) for row in rows) if rows else None


def fit_quality(labelled: DataFrame, random_key: int = 7) -> QualityModel:
    """Fit on all rows of ``labelled (features array<double>, label int)``; rows with a NULL label are ignored.

    Without any labelled row every text scores 0.5.  ``labelled`` is read three
    times, so pass a table.
    """
    labelled = labelled.where("label is not null")
    width = len(quality_features())
    moments = labelled.select([F.col("features")[i].alias(f"f{i}") for i in range(width)]).agg(
        *[f(f"f{i}") for i in range(width) for f in (F.mean, F.stddev_pop)]
    ).first()
    moments = np.array([x or 0.0 for x in moments]).reshape(width, 2)
    draws = np.random.default_rng(random_key)
    start = QualityModel(
        mean=moments[:, 0],
        scale=np.maximum(moments[:, 1], 1e-6),
        directions=draws.normal(size=(width, N_FEATURES)) / np.sqrt(width / 2),
        phases=draws.uniform(0, 2 * np.pi, N_FEATURES),
        weights=np.zeros(N_FEATURES + 1),
        curve=(np.array([0.0, 1.0]), np.array([0.5, 0.5])),
    )

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for frame in frames:
            if len(frame):
                x = start.expand(np.stack(frame["features"].to_list()))
                sums += x.T @ np.column_stack((x, frame["label"].to_numpy(float)))
        yield pd.DataFrame({"slot": [TaskContext.get().partitionId()], "sums": [sums.tobytes()]})

    total = _total(labelled.select("features", "label").mapInPandas(equations, _SUMS))
    if total is None or not total.any():
        return start
    total = total.reshape(N_FEATURES + 1, N_FEATURES + 2)
    n = total[-1, -2]
    weights = np.linalg.solve(total[:, :-1] + RIDGE * n / N_FEATURES * np.eye(N_FEATURES + 1), total[:, -1])
    fitted = QualityModel(start.mean, start.scale, start.directions, start.phases, weights, start.curve)

    raw = F.pandas_udf(lambda f: pd.Series(fitted.raw(np.stack(f.to_list()))), "double")
    edge = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), raw("features"))) * (BINS // 2))
    bins = labelled.groupBy(edge.alias("bin")).agg(F.count("*").alias("n"), F.mean("label").alias("good")).collect()
    bins.sort(key=lambda row: row["bin"])
    at = np.array([(row["bin"] + 0.5) / (BINS // 2) for row in bins])
    counts = np.array([row["n"] for row in bins], float)
    good = isotonic(np.array([float(row["good"]) for row in bins]), counts)
    return QualityModel(start.mean, start.scale, start.directions, start.phases, weights, (at, np.clip(good, 0, 1)))


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` (counts of ``text_stats``) with ``score``, the probability of good quality, 0 to 1."""
    score = F.pandas_udf(lambda f: pd.Series(model.score(np.stack(f.to_list()))), "double")
    return stats.withColumn("score", score(F.array(*[x.cast("double") for x in quality_features()])))


def labelled_features(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the documents that ``labels (id, label)`` names: features and label.

    An identifier labelled more than once counts once per label.
    """
    features = F.array(*[x.cast("double") for x in quality_features()]).alias("features")
    return stats.join(labels.select("id", "label"), "id").select(features, "label")


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns.

    Texts are counted, scored and dropped in one step, a block at a time.  NULL counts
    as empty text.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                counts = block_stats(block.data, block.starts)
                features = np.column_stack(_ratios(counts.__getitem__, np.log, np.log1p, np.sqrt, lambda c: np.maximum(c, 1)))
                yield batch.slice(block.first, block.last - block.first).filter(pa.array(model.score(features) >= least))

    return docs.mapInArrow(keep, docs.schema)
