"""Quality filtering by weak supervision: noisy rules vote, their accuracies are learned without labels.

Every rule looks at one property of a document and votes *good*, *bad* or
abstains.  Expectation-maximisation on the votes of all documents estimates how
often each rule votes each way on good and on bad documents; a document's verdict
is its posterior probability of being good, so one failed rule does not drop it
and two unreliable rules weigh less than one reliable rule.

The votes of ``R`` rules have at most ``3 ** R`` patterns.  Spark counts the
documents of each pattern, and the estimation runs on those counts, whose number
does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSTAIN, BAD, GOOD = 0, 1, 2
MAX_RULES = 10


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is outside the ``bad`` range and good where it is within the ``good`` range."""

    name: str
    value: Column
    good: tuple[float, float]
    bad: tuple[float, float]

    def vote(self) -> Column:
        value = self.value
        return (
            F.when((value < self.bad[0]) | (value > self.bad[1]), BAD)
            .when(value.between(*self.good), GOOD)
            .otherwise(ABSTAIN)
        )


def text_rules() -> list[Rule]:
    """Rules over the counts of ``text_stats``; a document without words leaves the ratios NULL, so they abstain.

    Each common fault is seen by two or three rules.  A fault that only one rule
    can see would count as that rule's error.
    """
    words, chars = F.expr("nullif(n_words, 0)"), F.expr("nullif(word_chars, 0)")
    return [
        Rule("word length", F.col("word_chars") / words, good=(3.5, 8.0), bad=(2.5, 12.0)),
        Rule("symbols per word", F.col("n_symbols") / words, good=(0.0, 0.1), bad=(0.0, 0.25)),
        Rule("symbols per character", F.col("n_symbols") / chars, good=(0.0, 0.02), bad=(0.0, 0.05)),
        Rule("symbols per mark", F.col("n_symbols") / (F.col("n_punctuation") + 1), good=(0.0, 0.5), bad=(0.0, 1.0)),
        Rule("repeated lines", F.col("n_dup_lines") / F.expr("nullif(n_lines, 0)"), good=(0.0, 0.2), bad=(0.0, 0.4)),
        Rule("repeated passages", F.col("n_repeat_words") / words, good=(0.0, 0.1), bad=(0.0, 0.3)),
        Rule("capitals", F.col("n_upper") / chars, good=(0.0, 0.15), bad=(0.0, 0.4)),
        Rule("exclamations", F.col("n_exclamations") / words, good=(0.0, 0.05), bad=(0.0, 0.3)),
        Rule("vocabulary", F.col("n_distinct_words") / F.sqrt(words), good=(3.5, 1e9), bad=(2.0, 1e9)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """``prior`` is the share of good documents; ``chances[r, y, v]`` is how likely rule r votes v on class y (1: good)."""

    prior: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being good for every row of votes."""
        rules = np.arange(votes.shape[1])
        good = np.log(self.prior) + np.log(self.chances[rules, 1, votes]).sum(1)
        bad = np.log1p(-self.prior) + np.log(self.chances[rules, 0, votes]).sum(1)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents have each.

    It starts from the belief that documents with a bad vote are bad, which fixes
    which class is the good one.  (Starting from the majority would give the bad
    class to the one fault that several rules see, and lose faults that only one sees.)
    Smoothing keeps every chance above zero, so no single vote is final.
    """
    belief = np.where((votes == BAD).any(1), 0.1, 0.9)
    model = VoteModel(0.5, np.full((votes.shape[1], 2, 3), 1 / 3))
    for _ in range(rounds):
        weight = np.stack((counts * (1 - belief), counts * belief))
        chances = np.stack([[np.bincount(v, w, 3) + 1 for w in weight] for v in votes.T])
        prior = float((weight[1].sum() + 1) / (counts.sum() + 2))
        model = VoteModel(prior, chances / chances.sum(2, keepdims=True))
        after = model.posterior(votes)
        if np.abs(after - belief).max() < 1e-6:
            break
        belief = after
    return model


def judge_quality(stats: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """``stats`` with ``quality`` (posterior probability of being good) and ``accepted`` (at or above ``threshold``).

    ``stats`` is read twice: once to count vote patterns and once to judge, so
    pass a table.  Columns named ``quality`` or ``accepted`` are replaced.  With
    no rows the result is empty.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    pattern = sum((rule.vote() * 3**i for i, rule in enumerate(rules)), F.lit(0))
    seen = stats.groupBy(pattern.alias("pattern")).count().collect()
    codes = np.array([row["pattern"] for row in seen], np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(rules)) % 3
    if len(codes):
        quality = fit_votes(votes, np.array([row["count"] for row in seen], float)).posterior(votes)
    else:
        quality = np.zeros(0)
    table = stats.sparkSession.createDataFrame(
        [(int(c), float(q)) for c, q in zip(codes, quality, strict=True)], "_pattern int, quality double"
    )
    return (
        stats.drop("quality", "accepted")
        .withColumn("_pattern", pattern)
        .join(F.broadcast(table), "_pattern")
        .drop("_pattern")
        .withColumn("accepted", F.col("quality") >= threshold)
    )
