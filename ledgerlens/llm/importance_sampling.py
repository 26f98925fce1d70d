"""Documents drawn by how much their n-grams resemble a target corpus.

All runs of one to three words are features, hashed into buckets by CRC-32. The corpus and the target
each have exact totals per bucket; a bucket's gain is the logarithm of their ratio, and a document
weighs the sum of its features' gains. Gumbel noise from a hash of doc_id turns the largest weights
into a draw without replacement that is the same in every run.

Hashing is cheap for the head of the vocabulary: the CRC states of frequent words and word pairs are
found once and broadcast, and longer features continue from them. Words and pairs of the tail are
hashed directly, with the same results, so what counts as frequent decides on speed alone.

Defined cases: null and empty texts have no features and weigh 0; repeated rows count once each; rows
without a doc_id share one noise value; an empty target or corpus has totals of 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.names import unused
from ledgerlens.session import require_checkpoint_dir

BUCKETS = 10_000
GAIN_SCALE = 1000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

# Frequent terms of a partition are candidates for the head; both numbers bound what is broadcast.
HEAD_TERMS = 20_000
PARTITION_TERMS = 1_000
COUNTED_TERMS = 200_000

# Capital letters become small ones; ASCII characters other than letters and digits part words.
_WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _forget_rare(counts: Counter) -> None:
    """Keep the terms seen more than once, and of too many the most frequent."""
    kept = {term: times for term, times in counts.items() if times > 1}
    if len(kept) > COUNTED_TERMS // 2:
        kept = dict(Counter(kept).most_common(COUNTED_TERMS // 4))
    counts.clear()
    counts.update(kept)


def _partition_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words and pairs of a partition; rare ones are forgotten now and then to bound memory."""
    words, pairs = Counter(), Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            found = split_words(text)
            words.update(found)
            pairs.update(zip(found, islice(found, 1, None)))
            for counts in (words, pairs):
                if len(counts) > COUNTED_TERMS:
                    _forget_rare(counts)
    head = [(word, n) for word, n in words.most_common(PARTITION_TERMS) if n > 1]
    head += [(b" ".join(pair), n) for pair, n in pairs.most_common(PARTITION_TERMS) if n > 1]
    yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in head], pa.binary()),
                                      pa.array([n for _, n in head], pa.int64())], ["term", "times"])


def frequent_states(documents: DataFrame, terms: int = HEAD_TERMS) -> dict[bytes | tuple[bytes, ...], int]:
    """CRC-32 of the corpus's most frequent words and pairs of words, at most ``terms`` of each."""
    require_checkpoint_dir(documents.sparkSession)
    found = documents.select("text").mapInArrow(_partition_head, "term binary, times long").groupBy("term").agg(
        F.sum("times").alias("times")).checkpoint()
    pair = F.contains("term", F.lit(b" "))
    states = {}
    for kind in (~pair, pair):
        for row in found.where(kind).orderBy(F.desc("times"), "term").limit(terms).collect():
            parts = tuple(bytes(row.term).split())
            states[parts if len(parts) > 1 else parts[0]] = crc32(row.term)
    return states


def feature_buckets(words: list[bytes], states: dict) -> np.ndarray:
    """Buckets of all runs of one to three ``words``."""
    known = states.get
    continued = [b" " + word for word in islice(words, 1, None)]
    single = [crc32(word) if state is None else state for word, state in zip(words, map(known, words))]
    pairs = [crc32(rest, before) if state is None else state for state, rest, before in zip(
        map(known, zip(words, islice(words, 1, None))), continued, single)]
    triples = map(crc32, islice(continued, 1, None), pairs)
    return np.array([*single, *pairs, *triples], dtype=np.int64) % BUCKETS


def bucket_totals(documents: DataFrame, states) -> np.ndarray:
    """How many features of all ``documents`` fall into each bucket; ``states`` is broadcast."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals += np.bincount(feature_buckets(split_words(text), states.value), minlength=BUCKETS)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "features"])

    totals = np.zeros(BUCKETS, dtype=np.int64)
    counted = documents.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket")
    for bucket, features in counted.agg(F.sum("features")).collect():
        totals[bucket] = features
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more a feature of each bucket speaks for the target than for the corpus, in thousandths."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(GAIN_SCALE * math.log(float((t + 1) * (all_corpus + BUCKETS)) / float((s + 1) * (all_target + BUCKETS))))
        for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of all ``documents``, by the texts of ``target``."""
    spark = documents.sparkSession
    states = spark.sparkContext.broadcast(frequent_states(documents))
    gains = bucket_gains(bucket_totals(documents, states), bucket_totals(target, states))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = split_words(text)
                buckets = feature_buckets(words, states.value)
                rows.append((len(words), len(buckets), int(gains[buckets].sum())))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.withColumn("score", F.col("weight") + F.floor(-GAIN_SCALE * F.log(-F.log(uniform))))


def with_draw_ranks(scored: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest scores, null for documents that are not drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words. Ranks come from the sizes
    of score ranges and the places within them, so no task sees all rows.
    """
    require_checkpoint_dir(scored.sparkSession)
    long_enough = F.col("n_words") >= least_words
    order = [F.desc(long_enough), F.desc("score"), F.asc_nulls_last("doc_id")]
    place, part, before = (unused(scored, name) for name in ("place", "part", "before"))
    # Row ids hold the number of the range above bit 33 and the place in it below.
    placed = (scored.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(place, F.monotonically_increasing_id()).withColumn(part, F.shiftright(place, 33)).checkpoint())
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)), F.count_if(long_enough)).orderBy(part).collect()
    drawn = sum(fitting for _, _, fitting in sizes) * percent // 100
    starts = [0, *accumulate(size for _, size, _ in sizes)]
    firsts = scored.sparkSession.createDataFrame(
        [(number, start) for (number, _, _), start in zip(sizes, starts)], f"{part} long, {before} long")
    rank = F.col(before) + F.col(place).bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(firsts), part).select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))
