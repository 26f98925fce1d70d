"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon is learned from labelled documents: words, and beginnings of words in languages that
inflect or compound, that occur in toxic documents far more often than chance allows. Its entries
form a trie. Each distinct word of a text is intersected with the trie as a Levenshtein automaton,
which finds the entries within one edit. An entry's weight, exact or misspelled, is how much more
often labelled documents with it are toxic than documents are at large.

A hit counts less where the words around it report or quote it and address nobody. A logistic
regression on the sum of a document's hits and their density gives its score.

Defined cases: a null or empty text has the score of a text without hits; without any toxic label
every document has that score; documents labelled twice count as toxic if one label says so.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import require_checkpoint_dir

# The lexicon is fitted on at most so many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 10_000
LEXICON_ENTRIES = 5_000
# Log-likelihood ratio against chance: about one false entry in a million candidates.
LEAST_EVIDENCE = 24.0
# Documents with an entry are toxic at least so many times as often as documents at large.
LEAST_LIFT = 2.5

SHORTEST_ENTRY, LONGEST_ENTRY = 3, 10
SHORTEST_MISSPELLED = 5
WORD_END = "$"
CONTEXT_WORDS = 6
QUOTED_WEIGHT = 0.25

_WORD = re.compile(r"[^\W\d_]+")
_QUOTE_OPENS, _QUOTE_CLOSES = "\"“„«‘'", "\"”“»’'"
# Words that report speech, and words that address the reader, in the corpus's four languages.
REPORTING = frozenset("""said says wrote called quoted quote word term reported slur insult
    sagte schrieb nannte zitat wort beleidigung dit écrit appelé mot terme insulte dijo escribió llamó palabra término
    insulto""".split())
ADDRESS = frozenset("you your you're du dich dein ihr euch tu te toi ton vous votre tú ti tus usted vosotros".split())

_CACHED_WORDS = 500_000


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    entry: str | None = None


def build_trie(entries: Iterable[str]) -> Node:
    root = Node()
    for entry in entries:
        node = root
        for letter in entry:
            node = node.children.setdefault(letter, Node())
        node.entry = entry
    return root


def lexicon_matches(word: str, trie: Node) -> dict[str, int]:
    """The trie's entries that ``word`` spells, or begins with, with their edit distance of 0 or 1.

    The automaton's states are bit sets over positions in the word, one set per number of edits; a
    branch of the trie is left as soon as both are empty. The first letter must agree, and entries
    shorter than ``SHORTEST_MISSPELLED`` letters match exactly only.
    """
    word += WORD_END
    places: dict[str, int] = {}
    for at, letter in enumerate(word):
        places[letter] = places.get(letter, 0) | 1 << at
    found: dict[str, int] = {}
    first = trie.children.get(word[0])
    stack = [(first, 2, 4)] if first else []
    full = (2 << len(word)) - 1
    while stack:
        node, exact, edited = stack.pop()
        if node.entry is not None:
            if exact:
                found[node.entry] = 0
            elif len(node.entry.rstrip(WORD_END)) >= SHORTEST_MISSPELLED:
                found[node.entry] = 1
        for letter, child in node.children.items():
            here = places.get(letter, 0)
            next_exact = (exact & here) << 1
            # One edit: a letter of the word matched after an edit, replaced, missing, or in excess.
            next_edited = ((edited & here) << 1 | exact << 1 | exact | next_exact << 1) & full
            if next_exact or next_edited:
                stack.append((child, next_exact, next_edited))
    return found


@dataclass
class ToxicityModel:
    """Weight of every lexicon entry by edit distance, and the coefficients of ``evidence``."""

    weights: dict[tuple[str, int], float]
    coefficients: np.ndarray


class Matcher:
    """Lexicon matches of whole texts, remembering the words already looked up."""

    def __init__(self, entries: Iterable[str]):
        self.trie = build_trie(entries)
        self.clean: set[str] = set()
        self.hits: dict[str, dict[str, int]] = {}

    def match(self, text: str) -> dict[str, dict[str, int]]:
        """The text's words that match, each with its entries and distances."""
        found = {}
        for word in set(_WORD.findall(text)) - self.clean:
            hits = self.hits.get(word)
            if hits is None:
                hits = lexicon_matches(word, self.trie)
                if hits:
                    self.hits[word] = hits
                else:
                    self.clean.add(word)
            if hits:
                found[word] = hits
        if len(self.clean) + len(self.hits) > _CACHED_WORDS:
            self.clean.clear()
            self.hits.clear()
        return found


def context_weight(before: str, after: str) -> float:
    """How much a hit between these two stretches of text counts as abuse rather than quotation."""
    words = {*_WORD.findall(before)[-CONTEXT_WORDS:], *_WORD.findall(after)[:CONTEXT_WORDS]}
    opened = max(map(before.rfind, _QUOTE_OPENS))
    quoted = opened >= 0 and len(before[opened:].split()) <= CONTEXT_WORDS and any(q in after for q in _QUOTE_CLOSES)
    return QUOTED_WEIGHT if (quoted or words & REPORTING) and not words & ADDRESS else 1.0


def evidence(text: str, matcher: Matcher, weights: dict[tuple[str, int], float]) -> tuple[float, float, float]:
    """A constant, the weight of all hits in a text, and their weight per hundred words, both on a log scale."""
    text = text.lower()
    total = 0.0
    for word, entries in matcher.match(text).items():
        if says := max(weights.get(hit, 0.0) for hit in entries.items()):
            for at in re.finditer(rf"(?<![^\W\d_]){word}(?![^\W\d_])", text):
                total += says * context_weight(text[max(0, at.start() - 80):at.start()], text[at.end():at.end() + 80])
    return 1.0, math.log1p(total), math.log1p(100 * total / (text.count(" ") + 20))


def score_text(text: str, matcher: Matcher, model: ToxicityModel) -> float:
    """The chance that a text is toxic."""
    return 1 / (1 + math.exp(-float(np.dot(evidence(text, matcher, model.weights), model.coefficients))))


def fit_coefficients(rows: np.ndarray, toxic: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the ridge spares the constant."""
    coefficients = np.zeros(rows.shape[1])
    penalty = np.diag([1e-3, *[ridge] * (rows.shape[1] - 1)])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ coefficients, -30, 30)))
        slope = rows.T @ (chance - toxic) + penalty @ coefficients
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        coefficients -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return coefficients


def _count(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents per key, combined within the partition."""
    counts = Counter()

    def combined() -> pa.RecordBatch:
        keys = {key for key, _ in counts}
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([counts[key, toxic] for key in keys], pa.int64())
                                            for toxic in (1, 0))], ["key", "toxic", "clean"])

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.update((key, toxic) for key in keys_of((text or "").lower()))
            if len(counts) > _CACHED_WORDS:
                yield combined()
                counts.clear()
    if counts:
        yield combined()


def _beginnings(text: str) -> set[str]:
    return {word[:size] for word in {w + WORD_END for w in _WORD.findall(text)}
            for size in range(SHORTEST_ENTRY, min(len(word), LONGEST_ENTRY) + 1)}


def _counted(labelled: DataFrame, keys_of) -> DataFrame:
    return (labelled.select("text", "toxic")
            .mapInArrow(lambda batches: _count(batches, keys_of), "key string, toxic long, clean long")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_entries(candidates: list[str]) -> list[str]:
    """The candidates, given by falling evidence, without those that begin or extend a better one."""
    chosen: set[str] = set()
    begun: set[str] = set()
    for entry in candidates:
        beginnings = {entry[:size] for size in range(1, len(entry) + 1)}
        if entry not in begun and not beginnings & chosen:
            chosen.add(entry)
            begun |= beginnings
    return sorted(chosen)


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon, its weights and the scale of scores from labelled documents: (doc_id, toxic) in ``labels``."""
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    # At most ``fit_documents`` rows of two numbers. The sample is read several times, the documents once.
    require_checkpoint_dir(documents.sparkSession)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(32).checkpoint()
    totals = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    rate = toxic / max(toxic + clean, 1)
    if not toxic or not clean:
        return ToxicityModel({}, np.array([math.log((toxic + 0.5) / (clean + 0.5)), 0.0, 0.0]))

    def surprise(part: Column, share: float) -> Column:
        seen = F.col("toxic") + F.col("clean")
        return F.when(part > 0, part * F.log(part / (seen * share))).otherwise(0.0)

    telling = (_counted(labelled, _beginnings)
               .where(F.col("toxic") >= min(LEAST_LIFT * rate, 0.9) * (F.col("toxic") + F.col("clean")))
               .withColumn("evidence", 2 * (surprise(F.col("toxic"), rate) + surprise(F.col("clean"), 1 - rate)))
               .where(F.col("evidence") >= LEAST_EVIDENCE)
               # Of beginnings that say the same, the longest says it most exactly.
               .orderBy(F.desc(F.round("evidence", 3)), F.desc(F.length("key")), "key").limit(LEXICON_ENTRIES))
    entries = choose_entries([row.key for row in telling.collect()])

    def hit_keys(text: str) -> set[str]:
        return {f"{distance}{entry}" for hits in matcher.match(text).values() for entry, distance in hits.items()}

    matcher = Matcher(entries)
    hits = {row.key: (row.toxic, row.clean) for row in _counted(labelled, hit_keys).collect()}
    weights = {}
    for entry in entries:
        for distance, trusted in ((0, 2), (1, 1)):
            bad, good = hits.get(f"{distance}{entry}", (0, 0))
            lift = math.log((bad + trusted) / (good + 1) * clean / toxic)
            if lift > 0.5:
                weights[entry, distance] = lift

    def evident(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Matcher({entry for entry, _ in weights})
        for batch in batches:
            rows = [evidence(text or "", lexicon, weights) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["one", "total", "density"]).assign(toxic=batch["toxic"].to_numpy())

    # At most ``fit_documents`` rows of four numbers.
    rows = np.array(labelled.select("text", "toxic").mapInPandas(
        evident, "one double, total double, density double, toxic long").collect())
    return ToxicityModel(weights, fit_coefficients(rows[:, :3], rows[:, 3]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher({entry for entry, _ in model.weights})
        for texts in batches:
            yield pd.Series([score_text(t, matcher, model) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double").asNondeterministic()(F.coalesce(text, F.lit("")))
