"""How document filters interact: what each removes in every order in which they could run.

Five filters are applied to each document at once, which gives it a mask of those that it fails.
Spark counts the masks per part of the corpus. A part's at most 32 counts become a decision diagram:
one level per filter, a branch for passing and one for failing, equal branches shared, and at every
node the documents below it. Swapping two adjacent levels turns the diagram for one order of the
filters into that for another, so all 120 orders take one swap each. Along the path on which every
filter is passed, the failing branches hold what each step removes.

Defined cases: a null text counts as an empty one, a null source as an empty string; documents that
are nobody's copy are those with the smallest doc_id of their text, repeated rows of it included, and
those without a doc_id; of several labels of one document the larger ones count; no documents give no
rows. Texts of any length are judged whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CODE_CHARACTERS = "[#$%&*|]"

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_text_filters(text: Column) -> Column:
    """Bits for the filters that look at one text: too short, repetitive, in capitals, code-like."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [F.size(words) < LEAST_WORDS,
             F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
             F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT,
             text.rlike(CODE_CHARACTERS)]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): how many documents of a part fail exactly the filters in ``mask``."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    # Copies of a text are counted before the shuffle and then meet on their own ids, however many there are.
    originals = (documents.where("doc_id IS NOT NULL").groupBy(digest.alias("digest"))
                 .agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True)))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), digest.alias("digest"),
                              failed_text_filters(text).alias("mask"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (judged.join(originals, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .groupBy("part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"))
            .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


class CountedDiagram:
    """A decision diagram over failure masks, with the weights of all documents below each node.

    ``levels[k]`` lists the nodes that decide on filter ``order[k]``, each as the positions of its passing
    and its failing branch in the next level. The last level holds the distinct weights of single masks.
    """

    def __init__(self, weights: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        none = (0,) * len(next(iter(weights.values())))
        nodes = [weights.get(mask, none) for mask in range(1 << filters)]
        self.levels = [list(dict.fromkeys(nodes))]
        self.below = [np.array(self.levels[0], dtype=np.int64)]
        for _ in self.order:
            places = [self.levels[0].index(node) for node in nodes]
            half = len(places) // 2
            nodes = list(zip(places[:half], places[half:]))
            self.levels.insert(0, list(dict.fromkeys(nodes)))
            self.below.insert(0, self._sums(self.levels[0], self.below[0]))

    @staticmethod
    def _sums(level: list[tuple[int, int]], below: np.ndarray) -> np.ndarray:
        passing, failing = np.array(level).T
        return below[passing] + below[failing]

    def swap(self, at: int) -> None:
        """Let the filters of levels ``at`` and ``at + 1`` change places; all other levels stay as they are."""
        lower, turned = self.levels[at + 1], {}
        self.levels[at] = [
            tuple(turned.setdefault(pair, len(turned)) for pair in zip(lower[passing], lower[failing]))
            for passing, failing in self.levels[at]]
        self.levels[at + 1] = list(turned)
        self.below[at + 1] = self._sums(self.levels[at + 1], self.below[at + 2])
        self.order[at], self.order[at + 1] = self.order[at + 1], self.order[at]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(filter, kept, removed) along the path on which every filter is passed."""
        node = 0
        for level, decided in enumerate(self.order):
            node, failing = self.levels[level][node]
            yield decided, self.below[level + 1][node], self.below[level + 1][failing]


def adjacent_swaps(items: int) -> list[int]:
    """Positions of neighbours whose swaps, one after another, lead through every order of ``items`` things."""
    if items < 2:
        return []
    swaps, leftwards = [], True
    for inner in [*adjacent_swaps(items - 1), None]:
        # The last thing walks through the others from end to end, then these change once.
        swaps += reversed(range(items - 1)) if leftwards else range(items - 1)
        if inner is not None:
            swaps.append(inner + leftwards)
        leftwards = not leftwards
    return swaps


def audited_steps(weights: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """The steps of every filter order over one part's (documents, good, toxic) by mask, without the part."""
    diagram = CountedDiagram(weights, len(FILTERS))
    fails = [sum(w[0] for mask, w in weights.items() if mask >> bit & 1) for bit in range(len(FILTERS))]
    alone = [weights.get(1 << bit, (0,))[0] for bit in range(len(FILTERS))]
    rows, totals = [], [0] * len(FILTERS)
    for swap in [None, *adjacent_swaps(len(FILTERS))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(FILTERS[bit] for bit in diagram.order)
        for step, (bit, kept, removed) in enumerate(diagram.steps(), 1):
            documents, good, toxic = removed.tolist()
            totals[bit] += documents
            rows.append((bit, order, step, int(kept[0]), documents, fails[bit] - documents, alone[bit], good, toxic))
    return [(*row, totals[bit]) for bit, *row in rows]


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step: documents kept and removed there, and what the removal costs.

    ``documents`` has doc_id, text and source, whose values are the parts; ``labels`` has doc_id, quality
    and toxic. ``redundant`` documents fail the step's filter but left before, ``unique_fails`` fail no
    other one, ``shapley`` is what the filter removes over all orders together.
    """
    counts = failure_counts(documents.select("doc_id", "text", "source"), labels.select("doc_id", "quality", "toxic"))
    diagrams = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STEPS.split(", ")]
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"]):
                weights = {m["mask"]: (m["documents"], m["good"], m["toxic"]) for m in masks}
                yield pd.DataFrame([(part, *row) for row in audited_steps(weights)], columns=names)

    return diagrams.mapInPandas(audit, STEPS)
