"""Text quality without hand labels: heuristic labellers, a label model, and a linear scorer.

Simple labellers vote on every document: junk, fine, or nothing to say. They overlap and err, so
expectation-maximisation over the counts of vote patterns estimates how often each one is right,
and from that the chance that a document with given votes is junk. A logistic regression on hashed
features of the text then learns these chances and scores every document.

All documents vote, and only the vote patterns' counts reach the driver: at most three to the power
of the number of labellers. The scorer is fitted on a bounded sample.

Defined cases: null and empty texts and texts under five words draw no votes and are fine; where no
labeller finds junk, every document is fine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.names import unused

# The scorer is fitted on at most about so many documents, chosen by a hash of their text.
FIT_DOCUMENTS = 8_000
SAMPLE_HASHES = 1 << 40
HASHED_PAIRS = 1024
JUNK_LIMIT = 0.5

FINE, SILENT, JUNK = 0, 1, 2

# Each kind of junk is known to two labellers at least, or the label model could not tell who is right.
# Per labeller: its measure, and the limits beyond which it calls a text junk or fine.
LABELLERS = {
    "symbols": (0.08, 0.02),  # share of characters that are neither letters, digits nor common punctuation
    "capitals": (0.3, 0.1),  # share of letters
    "shouted": (0.4, 0.1),  # share of words in capitals
    "separators": (0.2, 0.02),  # bars and tabs per word
    "marks": (0.09, 0.05),  # share of characters that are any punctuation
    "sameness": (0.4, 0.25),  # 1 / (distinct words / square root of words)
    "repetition": (5.0, 2.5),  # words per distinct word
}
LEAST_WORDS = 5
LEAST_WORDS_REPEATED = 30

_LETTERS = np.zeros(256)
_LETTERS[[*range(65, 91), *range(97, 123), *range(192, 256)]] = 1
_CAPITALS = np.zeros(256)
_CAPITALS[65:91] = 1
_STARTS = np.ones(256)  # bytes that begin a character
_STARTS[128:192] = 0
_SYMBOLS = np.zeros(256)
_SYMBOLS[list(b"#$%&*~^=<>{}\\@_")] = 1
_SEPARATORS = np.zeros(256)
_SEPARATORS[list(b"|\t")] = 1
_MARKS = np.zeros(256)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_BYTE_GROUPS = np.stack([_LETTERS, _CAPITALS, _STARTS, _SYMBOLS, _SEPARATORS, _MARKS], axis=1)


def measure(text: str) -> tuple[int, np.ndarray]:
    """A text's number of words, and its measures in the order of ``LABELLERS``."""
    words = text.split()
    count, distinct = len(words), max(len(set(words)), 1)
    histogram = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    letters, capitals, chars, symbols, separators, marks = histogram @ _BYTE_GROUPS
    repeats = count >= LEAST_WORDS_REPEATED
    return count, np.array([
        symbols / max(chars, 1), capitals / max(letters, 1),
        sum(map(str.isupper, words)) / max(count, 1), separators / max(count, 1),
        marks / max(chars, 1), count ** 0.5 / distinct if repeats else 0.0, count / distinct if repeats else 1.0])


_JUNK_FROM, _FINE_BELOW = np.array(list(LABELLERS.values())).T


def vote(text: str) -> np.ndarray:
    """The labellers' votes on a text."""
    words, measures = measure(text)
    if words < LEAST_WORDS:
        return np.full(len(LABELLERS), SILENT)
    return np.where(measures > _JUNK_FROM, JUNK, np.where(measures < _FINE_BELOW, FINE, SILENT))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """The prior of junk and each labeller's vote distribution under (fine, junk), by EM.

    ``patterns`` has a row of votes per distinct pattern. EM starts from any vote of junk meaning junk.
    """
    junk = np.where((patterns == JUNK).any(axis=1), 0.9, 0.02)
    chosen = np.eye(3)[patterns]  # pattern, labeller, vote
    expected = np.array([[[0.70, 0.29, 0.01]], [[0.60, 0.10, 0.30]]])
    for _ in range(rounds):
        weights = np.stack([(1 - junk) * counts, junk * counts])
        prior = (weights[1].sum() + 1) / (counts.sum() + 20)
        # Worth a twentieth of the documents: labellers rarely call a fine document junk, and each knows
        # one kind of junk and finds the others fine.
        rates = np.einsum("cp,plv->clv", weights, chosen) + counts.sum() / 20 * expected
        rates /= rates.sum(axis=2, keepdims=True)
        junk = posterior(patterns, prior, rates)
    return prior, rates


def posterior(patterns: np.ndarray, prior: float, rates: np.ndarray) -> np.ndarray:
    """The chance of junk for each pattern of votes."""
    labellers = np.arange(patterns.shape[1])
    evidence = np.log(rates[1][labellers, patterns] / rates[0][labellers, patterns]).sum(axis=1)
    return 1 / (1 + np.exp(np.clip(-(np.log(prior / (1 - prior)) + evidence), -50, 50)))


def features(text: str) -> np.ndarray:
    """Hashed shares of neighbouring byte pairs, the measures relative to the labellers' limits, and a constant."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = ((data[:-1] * 256 + data[1:]) * np.uint32(2654435761)) >> np.uint32(22)
    hashed = np.sqrt(np.bincount(pairs, minlength=HASHED_PAIRS) / max(len(pairs), 1))
    _, measures = measure(text)
    return np.r_[hashed, np.minimum(measures / _JUNK_FROM, 2.0), 1.0].astype(np.float32)


def fit_scorer(rows: np.ndarray, chances: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by accelerated gradient descent."""
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    # The loss curves by at most a quarter of the rows' mean square.
    rate = 4 / max(float((rows ** 2).sum(axis=1).mean()), 1e-9)
    for step in range(steps):
        error = 1 / (1 + np.exp(-(rows @ ahead))) - chances
        moved = ahead - rate * (rows.T @ error / len(rows) + ridge * ahead)
        ahead = (moved + step / (step + 3) * (moved - weights)).astype(np.float32)
        weights = moved
    return weights.astype(np.float32)


def _votes(text: Column) -> Column:
    def cast(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(["".join(map(str, vote(t))) for t in texts], dtype=object)

    return F.pandas_udf(cast, "string")(F.coalesce(text, F.lit("")))


def _patterns(votes: list[str]) -> np.ndarray:
    return np.array([[int(v) for v in pattern] for pattern in votes])


def sampled_hashes(share: float) -> int:
    """How many of ``SAMPLE_HASHES`` hash values stand for a ``share`` of the texts; never none."""
    return math.ceil(min(1.0, share) * SAMPLE_HASHES)


def fit_quality(documents: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> np.ndarray | None:
    """The scorer's weights, from the votes of all documents; None if no labeller finds junk."""
    seen = documents.select(_votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not any(str(JUNK) in row.votes for row in seen):
        return None
    counts = np.array([row["count"] for row in seen], dtype=float)
    model = fit_label_model(_patterns([row.votes for row in seen]), counts)

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            yield pd.DataFrame({"votes": ["".join(map(str, vote(t))) for t in texts],
                                "features": [features(t).tobytes() for t in texts]})

    sample = (documents.select("text")
              .where(F.pmod(F.xxhash64("text", F.lit("quality")), F.lit(SAMPLE_HASHES)) < sampled_hashes(fit_documents / counts.sum()))
              .mapInPandas(featured, "votes string, features binary")
              .limit(2 * fit_documents).collect())
    if not sample:
        return None
    rows = np.stack([np.frombuffer(row.features, np.float32) for row in sample])
    return fit_scorer(rows, posterior(_patterns([row.votes for row in sample]), *model).astype(np.float32))


def junk_chance(text: Column, weights: np.ndarray | None) -> Column:
    """The scorer's chance that a text is junk."""
    if weights is None:
        return F.lit(0.0)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-float(features(t) @ weights))) if len(t.split(None, LEAST_WORDS)) >=
                             LEAST_WORDS else 0.0 for t in texts], dtype="float64")

    # A second evaluation, in a filter on its own result, would score every text twice.
    return F.pandas_udf(score, "double").asNondeterministic()(F.coalesce(text, F.lit("")))


def quality_scores(documents: DataFrame) -> DataFrame:
    """(doc_id, quality, keep): the chance that a document is fine, and whether it is more likely than not."""
    scored = documents.select("doc_id", junk_chance(F.col("text"), fit_quality(documents)).alias("junk"))
    return scored.select("doc_id", (1 - F.col("junk")).alias("quality"), (F.col("junk") < JUNK_LIMIT).alias("keep"))


def without_junk(documents: DataFrame) -> DataFrame:
    """The documents that are more likely fine than junk, with their columns as they were."""
    junk = unused(documents, "junk")
    return (documents.withColumn(junk, junk_chance(F.col("text"), fit_quality(documents)))
            .where(F.col(junk) < JUNK_LIMIT).drop(junk))
