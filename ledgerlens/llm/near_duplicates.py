"""Near-duplicate documents by bottom-k sketches, confirmed on their full shingle sets.

One hash function orders all shingles, and a document's sketch is its k smallest hashes. Two documents
that share enough shingles share many retained values, so an inverted list per value names the pairs
to look at, and how many values a pair shares estimates its similarity from the union's sketch.
What passes is compared exactly.

Documents with equal sets count once. Lists of common passages would pair everything with everything,
so long lists are left out of the pairing. Only documents whose retained values lie mostly in long
lists can lose a partner by that; these are compared in blocks of bounded size, with full sets.

Defined cases: a text without words is linked with nothing; one with fewer words than a shingle is
a single shingle; documents without an id take part, but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.names import unused
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import require_checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH = 64
# Of 64 values of a union's sketch, a pair at the limit shares 48 on average; fewer than 29 are
# over five standard deviations away.
LEAST_SHARED = 29
LONG_LIST = 32
# Of a document's values in long lists, so many find its partners: the chance to miss one is 0.25 ** 8.
BLOCK_VALUES = 8
BLOCK_DOCUMENTS = 256

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for every word of a text, in order; A-Z count as lower case."""
    letters = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    kept = np.r_[False, _IN_WORD[letters], False]
    edges = np.flatnonzero(kept[1:] != kept[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(_LETTERS[letters[kept[1:-1]]] * powers[place], starts))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words."""
    words = word_hashes(text or "")
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.int64)
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for at in range(size):
        runs = _mixed(runs + words[at:len(words) - size + 1 + at])
    return np.unique(runs.view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    values = shingles.view(np.uint64)
    return int(_mixed(np.array([_mixed(values * _STEP).sum() + np.uint64(len(values))])).view(np.int64)[0])


def _hashed(documents: DataFrame, kept: int | None) -> DataFrame:
    """(doc_id, n_shingles, set_id, shingles), with the ``kept`` smallest hashes or all."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            values = [s[:kept] for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32),
                                         np.concatenate([np.empty(0, np.int64), *values]))],
                ["doc_id", "n_shingles", "set_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, n_shingles long, set_id long, shingles array<long>")


def _least_shared(shingles: Column) -> Column:
    """How many retained values a similar partner shares at least: small sets are their own sketch."""
    whole = F.ceil(shingles * SIMILAR_PERCENT / 100)
    return F.when(shingles * 100 <= SKETCH * SIMILAR_PERCENT, whole).otherwise(F.lit(LEAST_SHARED))


def similar(shared: Column, first: Column, second: Column) -> Column:
    """Whether sets of these sizes with ``shared`` elements in common are similar enough."""
    return shared * 100 >= (first + second - shared) * SIMILAR_PERCENT


def _candidates(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs (a, b) from the short lists whose shared values suffice, counting unseen long lists as shared."""
    short = members.where(F.col("listed") <= LONG_LIST).select("value", "set_id", "n_shingles")
    a, b = short.alias("a"), short.alias("b")
    close = (F.least("a.n_shingles", "b.n_shingles") * 100
             >= F.greatest("a.n_shingles", "b.n_shingles") * SIMILAR_PERCENT)
    pairs = (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.set_id") < F.col("b.set_id")) & close)
             .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("shared"),
                  F.max(_least_shared(F.greatest("a.n_shingles", "b.n_shingles"))).alias("needed"),
                  F.max(_least_shared(F.least("a.n_shingles", "b.n_shingles"))).alias("needed_less")))
    unseen = crowded.select("set_id", "crowded")
    return (pairs.join(unseen.withColumnsRenamed({"set_id": "a", "crowded": "in_a"}), "a", "left")
            .join(unseen.withColumnsRenamed({"set_id": "b", "crowded": "in_b"}), "b", "left")
            .where(F.col("shared") + F.least(F.coalesce("in_a", F.lit(0)), F.coalesce("in_b", F.lit(0)))
                   >= F.least("needed", "needed_less"))
            .select("a", "b"))


def link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what is similar among a block's documents: a spanning forest, not all pairs."""
    sets, ids = block["shingles"].to_list(), block["set_id"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, column.max() + 1, 16384):
        here = (column >= first) & (column < first + 16384)
        present = np.zeros((len(sets), 16384), dtype=np.float32)
        present[row[here], column[here] - first] = 1
        shared += present @ present.T
    linked = shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * SIMILAR_PERCENT
    links, fresh = [], np.ones(len(sets), dtype=bool)
    while fresh.any():
        frontier = [int(np.argmax(fresh))]
        fresh[frontier[0]] = False
        while frontier:
            at = frontier.pop()
            found = np.flatnonzero(linked[at] & fresh)
            fresh[found] = False
            frontier += found.tolist()
            links += [(ids[at], ids[other]) for other in found]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _crowded_links(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among documents that mostly consist of common passages, block by block of each long list."""
    values = crowded.where("suspect").select("set_id", F.explode("values").alias("value"))
    blocks = (values.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"),
                                          F.count(F.lit(1)).alias("listed"))
              .where(F.col("listed") > 1).drop("listed"))
    own = F.pmod(F.xxhash64("set_id", "value"), F.col("blocks"))
    placed = (values.join(blocks, "value").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("set_id", "value", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("last")))
    return (placed.join(sets, "set_id").groupBy("value", "first", "last")
            .applyInPandas(link_block, "a long, b long"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group, named by its smallest doc_id.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
    0.75, and grouped with everything they reach over links. The document that names a group is kept.
    """
    require_checkpoint_dir(documents.sparkSession)
    rows = _hashed(documents, SKETCH).checkpoint()
    classes = (rows.where("set_id IS NOT NULL").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("shingles").alias("shingles")))
    values = classes.select("set_id", "n_shingles", F.explode("shingles").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).where(F.col("listed") > 1)
    members = values.join(shared, "value").checkpoint()
    crowded = (members.where(F.col("listed") > LONG_LIST).groupBy("set_id")
               .agg(F.count(F.lit(1)).alias("crowded"), F.first("n_shingles").alias("n_shingles"),
                    F.slice(F.sort_array(F.collect_list("value")), 1, BLOCK_VALUES).alias("values"))
               .withColumn("suspect", F.col("crowded") >= _least_shared(F.col("n_shingles")))).checkpoint()
    pairs = _candidates(members, crowded).checkpoint()
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
              .union(crowded.where("suspect").select("set_id")).distinct())
    wanted_documents = rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = (_hashed(documents.join(wanted_documents.select("doc_id").distinct(), "doc_id", "left_semi"), None)
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")).checkpoint())
    side = sets.select("set_id", "shingles", F.size("shingles").alias("size"))
    confirmed = (pairs.join(side.withColumnsRenamed({"set_id": "a", "shingles": "of_a", "size": "n_a"}), "a")
                 .join(side.withColumnsRenamed({"set_id": "b", "shingles": "of_b", "size": "n_b"}), "b")
                 .where(similar(F.size(F.array_intersect("of_a", "of_b")), F.col("n_a"), F.col("n_b")))
                 .select("a", "b"))
    links = confirmed.union(_crowded_links(crowded, sets)).distinct().checkpoint()
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(linked, links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    groups = (rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
              .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "component").select("set_id", "component_id").checkpoint()
    return (rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns as they were."""
    name = unused(documents, "kept_id")
    kept = near_duplicate_groups(documents).where("kept").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
