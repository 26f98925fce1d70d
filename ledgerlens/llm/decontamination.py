"""Benchmark passages inside training documents, found by Wu-Manber multi-pattern search over words.

Patterns are all runs of ``WINDOW`` consecutive words of the benchmark items; an item with fewer words
is one shorter pattern. A shift table over blocks of words says how far the search may jump from
each position; where it says zero, the block's bucket names the patterns to compare directly.

The benchmark is read in parts of bounded size, each of which searches all documents, so no size
limit applies to it. Usually there is one part.

Defined cases: a null or empty text has no words and no hits; an item without words matches nothing;
items without an id are ignored; items that repeat a text are all reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.names import unused
from ledgerlens.session import require_checkpoint_dir

WINDOW = 10
BLOCK = 3
# Benchmark words per part: bounds what is sent to every task to a few hundred megabytes.
WORDS_PER_PART = 2_000_000

# ASCII letters in lower case, digits as they are, other ASCII characters as spaces; all else is part of a word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))

HITS = "struct<n_words: long, ranges: array<struct<first: long, last: long>>, items: array<long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, patterns: Iterable[tuple[bytes, ...]]):
        patterns = list(patterns)
        self.length = len(patterns[0])
        self.block = min(BLOCK, self.length)
        self.longest_shift = self.length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.longest_shift), self.length - end)
            self.buckets[pattern[-self.block:]].append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(position, pattern) of every occurrence."""
        shift, longest, block, length = self.shift, self.longest_shift, self.block, self.length
        end, count = length, len(words)
        while end <= count:
            jump = shift.get(key := tuple(words[end - block:end]), longest)
            if jump:
                end += jump
                continue
            seen = tuple(words[end - length:end])
            for pattern in self.buckets[key]:
                if pattern == seen:
                    yield end - length, pattern
            end += 1


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _search_part(items: list[tuple[int, list[bytes]]], spark: SparkSession):
    """A function column that adds the hits of these items to the hits found so far."""
    owners: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
    for item_id, words in items:
        for first in range(max(1, len(words) - WINDOW + 1)):
            owners[tuple(words[first:first + WINDOW])].add(item_id)
    shared = spark.sparkContext.broadcast(dict(owners))

    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        by_length = defaultdict(list)
        for pattern in shared.value:
            by_length[len(pattern)].append(pattern)
        searches = [PatternSearch(patterns) for patterns in by_length.values()]
        for texts, before in batches:
            rows = []
            for text, ranges, found in zip(texts, before["ranges"], before["items"]):
                words = words_of(text)
                spans, names = [(r["first"], r["last"]) for r in ranges], set(found)
                for patterns in searches:
                    for at, pattern in patterns.find(words):
                        spans.append((at, at + patterns.length))
                        names |= shared.value[pattern]
                rows.append((len(words), [{"first": a, "last": b} for a, b in _merged(spans)], sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    # A second evaluation, in a filter on its own result, would search every text twice.
    return F.pandas_udf(search, HITS).asNondeterministic()


def _parts(benchmark: DataFrame, words_per_part: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    part, size = [], 0
    for item in benchmark.where("item_id IS NOT NULL").select("item_id", "text").toLocalIterator():
        if words := words_of(item.text):
            part.append((item.item_id, words))
            size += len(words)
            if size >= words_per_part:
                yield part
                part, size = [], 0
    if part:
        yield part


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, column: str = "benchmark_hits",
                        words_per_part: int = WORDS_PER_PART) -> DataFrame:
    """``documents`` with a column of (n_words, ranges, items) about benchmark passages in ``text``.

    ``ranges`` are the half-open word ranges inside any occurrence, merged; ``items`` the items that
    occur. An existing column of that name is replaced.
    """
    spark = documents.sparkSession
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(_field("ranges")).alias("ranges"),
                    F.array().cast("array<long>").alias("items"))
    found = documents.withColumn(column, none)
    parts = _parts(benchmark, words_per_part)
    part = next(parts, [])  # without any pattern the words are still counted
    while part is not None:
        found = found.withColumn(column, _search_part(part, spark)(F.col("text"), F.col(column)))
        part = next(parts, None)
        if part is not None:
            # One part's tables in memory at a time.
            require_checkpoint_dir(spark)
            found = found.checkpoint()
    return found


def _field(name: str) -> str:
    return re.search(rf"{name}: (array<.*?>>)", HITS)[1]


def hit_words(hits: Column) -> Column:
    """How many words lie inside benchmark passages."""
    return F.aggregate(hits["ranges"], F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items that occur."""
    hits = F.col("benchmark_hits")
    names = F.array_join(F.sort_array(F.transform(hits["items"], lambda i: i.cast("string"))), ",")
    return (with_benchmark_hits(documents.select("doc_id", "text"), benchmark)
            .select("doc_id", hits["n_words"].alias("n_words"), hit_words(hits).alias("n_hit"),
                    F.size(hits["items"]).cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their columns as they were."""
    column = unused(documents, "benchmark_hits")
    return (with_benchmark_hits(documents, benchmark, column)
            .where(F.size(F.col(column)["items"]) == 0).drop(column))
