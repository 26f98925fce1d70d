"""Repeated lines across documents, also with small edits, cut down to their first occurrence.

Lines are normalised to lower-case letters and digits with single spaces. Equal ones are one line.
Lines that may be similar meet on keys that small edits leave alone: pairs of longer words, neighbours in
the order of their hashes, or four words where most are short, and for short lines their beginning and end, or the line with each
character left out. Scripts without spaces have runs of three characters in place of words.

Each key first compares its lines with one of them only, a different one per key, by edit distance. Groups
of copies come together that way at a cost that grows with their number. Only lines of a key that are in
different groups by then are compared in pairs. The first occurrence of a group, by doc_id and position,
stays; the others leave their documents.

Defined cases: blank lines and lines without letters or digits stay where they are; a text whose every
line leaves becomes empty; null texts stay null; repeated rows of one document share one decision, so
their lines stay or go together; of rows without an id every line stays; columns of any name are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.names import unused
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import stored

# Similar lines differ in at most this share of the longer one's characters.
EDITS_PERCENT = 10
# Under 20 characters one edit is allowed. Lines from 18 characters on can be similar to longer ones.
ONE_EDIT_LENGTHS = (9, 19)
WORD_KEYS_FROM = 18
TELLING_LENGTH = 5
TELLING_WORDS = 8
KEYS = 6
FEW_WORDS = 16
# The last bits of a line's id hold its length on a scale of 2% steps. Similar lines are at most six steps apart.
LENGTH_BITS = 10
LENGTH_STEP = 1.02
NEAR_STEPS = 6
# What is looked up in up to so many documents, some 60 bytes each, is broadcast, so that their texts stay where
# they are; for more documents the texts are shuffled.
BROADCAST_DOCUMENTS = 2_000_000
# The length of the pieces by which lines are told apart before their edits are counted.
PIECE = 5


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between words; line ends stay."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def allowed_edits(length: Column) -> Column:
    """The edits that similar lines may differ by, the longer one having ``length`` characters."""
    return F.floor(length * EDITS_PERCENT / 100).cast("int")


def line_id(line: Column) -> Column:
    """A hash of the line that ends in the scale of its length."""
    scale = F.least(F.floor(F.log(LENGTH_STEP, F.length(line))), F.lit(2**LENGTH_BITS - 1))
    return F.shiftleft(F.xxhash64(line), LENGTH_BITS).bitwiseOR(scale)


def near_lengths(a: Column, b: Column) -> Column:
    """Whether lines with the ids ``a`` and ``b`` have lengths of which similar lines can be."""
    scale = F.lit(2**LENGTH_BITS - 1)
    return F.abs(a.bitwiseAND(scale) - b.bitwiseAND(scale)) <= NEAR_STEPS


def _text_id() -> Column:
    """A hash of a document's id and text: repeated rows of a document have the same."""
    return F.xxhash64("doc_id", "text")


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, at, line) for every line with letters or digits."""
    # Hashed before its lines are exploded, a text isn't copied beside each of them. The outer form keeps
    # the optimizer from normalising each text once more for a filter on its lines.
    return (documents.where("doc_id IS NOT NULL")
            .select("doc_id", _text_id().alias("text_id"), F.split(normalised(F.col("text")), "\n").alias("lines"))
            .select("doc_id", "text_id", F.posexplode_outer("lines").alias("at", "line"))
            .withColumn("line", F.trim("line")).where("line <> ''"))


def hashed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, at, line_id, keys) for every line with letters or digits."""
    return _lines(documents).select("doc_id", "text_id", "at", line_id(F.col("line")).alias("line_id"),
                                    line_keys(F.col("line")).alias("keys"))


def _once(column: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used: a lambda's argument is."""
    return F.get(F.transform(F.array(column), then), F.lit(0))


def line_keys(line: Column) -> Column:
    """Hashes of which similar lines have at least one in common, but for rare cases of many scattered edits."""
    none = F.array().cast("array<bigint>")

    def ends(words: Column, count: Column) -> Column:
        return F.when(count > 0, F.array(F.xxhash64(F.lit("first"), F.slice(words, 1, count)),
                                         F.xxhash64(F.lit("last"), F.slice(words, -count, count)))).otherwise(none)

    def neighbours(words: Column, count: int, most: int = KEYS) -> Column:
        """At most ``most`` keys of ``count`` words each, neighbours in the order of their hashes."""
        hashes = F.sort_array(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))
        return _once(hashes, lambda found: F.when(F.size(found) >= count, F.transform(
            F.sequence(F.lit(1), F.greatest(F.least(F.size(found) - count + 1, F.lit(most)), F.lit(1))),
            lambda at: F.xxhash64(F.slice(found, at, count)))).otherwise(none))

    def by_words(words: Column) -> Column:
        # Long words say more about a line than frequent ones, which are short.
        found = _once(F.filter(words, lambda word: F.length(word) >= TELLING_LENGTH), lambda long: (
            F.when(F.size(long) >= TELLING_WORDS, neighbours(long, 2)).otherwise(neighbours(words, 4, 2 * KEYS))))
        size = F.size(words)
        # The second length is that of a line with one word less.
        both_ends = F.concat(ends(words, F.floor((size - 1) / 2).cast("int")), ends(words, F.floor((size - 2) / 2).cast("int")))
        return _once(found, lambda keys: F.concat(
            keys, F.when((size < FEW_WORDS) | (F.size(keys) < KEYS), both_ends).otherwise(none)))

    def runs(characters: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(characters) - 2, F.lit(1))),
                           lambda at: F.array_join(F.slice(characters, at, 3), ""))

    # Scripts without spaces have few and long words.
    by_signs = _once(F.split(line, ""), lambda signs: neighbours(runs(signs), 2))
    keys = _once(F.split(line, " "), lambda words: F.when(
        F.size(words) * 12 < F.length(line), by_signs).otherwise(by_words(words)))
    without_one = F.transform(F.sequence(F.lit(0), F.length(line)), lambda at: F.xxhash64(
        F.concat(F.substr(line, F.lit(1), at), F.substr(line, at + 2))))
    return F.array_distinct(F.concat(F.when(F.length(line).between(*ONE_EDIT_LENGTHS), without_one).otherwise(none),
                                     F.when(F.length(line) >= WORD_KEYS_FROM, keys).otherwise(none)))


def shared_keys(places: DataFrame) -> DataFrame:
    """(key, line_id, hub): the lines of every key that different lines have, and one line of each key."""
    # Mixed with the key, the smallest line is another one for each key.
    mixed, same_key = F.col("line_id").bitwiseXOR(F.col("key")), Window.partitionBy("key")
    return (places.select("line_id", F.explode("keys").alias("key"))
            .select("key", "line_id", F.min(mixed).over(same_key).alias("least"), F.max(mixed).over(same_key).alias("most"))
            .where("least <> most")
            .select("key", "line_id", F.col("least").bitwiseXOR(F.col("key")).alias("hub")).distinct())


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines of near lengths that share a key and have different values in ``group``."""
    a, b = members.alias("a"), members.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") < F.col("b.group"))
                   & near_lengths(F.col("a.line_id"), F.col("b.line_id")))
            .select(F.least("a.line_id", "b.line_id").alias("a"), F.greatest("a.line_id", "b.line_id").alias("b")).distinct())


def _with_found(documents: DataFrame, found: DataFrame, text_id: str, how: str) -> DataFrame:
    """``documents`` joined with what was ``found`` in them, by the ``text_id`` of the latter."""
    found = F.broadcast(found) if found.count() <= BROADCAST_DOCUMENTS else found
    return documents.join(found, _text_id() == F.col(text_id), how)


def _texts(documents: DataFrame, places: DataFrame) -> DataFrame:
    """(line_id, line): the normalised lines at ``places`` (first)."""
    wanted = stored(places.groupBy(F.col("first.text_id").alias("_text_id")).agg(F.collect_set("first.at").alias("_wanted")))
    lines = F.transform("_wanted", lambda at: F.get("_lines", at))
    return (_with_found(documents.select("doc_id", "text"), wanted, "_text_id", "inner")
            .select("_wanted", F.split("text", "\n").alias("_lines"))
            .select(F.explode_outer(lines).alias("line")).select(F.trim(normalised(F.col("line"))).alias("line"))
            .select(line_id(F.col("line")).alias("line_id"), "line")
            .groupBy("line_id").agg(F.first("line").alias("line")))


def _common_start(a: str, b: str) -> int:
    same, most = 0, min(len(a), len(b))
    while same < most:
        middle = (same + most + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            most = middle - 1
    return same


def edits_between(a: str, b: str) -> int:
    """The edit distance of two texts, a whole column of its table at a time as the bits of integers (Myers, 1999)."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for at, sign in enumerate(a):
        places[sign] = places.get(sign, 0) | 1 << at
    every, last, edits = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = every, 0
    for sign in b:
        same = places.get(sign, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (every & ~(diagonal | up)), up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(diagonal | right_up)) & every, right_up & diagonal & every
    return edits


def are_within_edits(a: str, b: str, allowed: int) -> bool:
    """Whether two texts are at most ``allowed`` edits apart.

    Most pairs are told without their distance: replacing each changed word takes few enough edits, or more
    pieces of one text are missing near their place in the other than edits could have changed.
    """
    if abs(len(a) - len(b)) > allowed:
        return False
    words_a, words_b = a.split(" "), b.split(" ")
    if len(words_a) == len(words_b) and sum(
            max(len(x), len(y)) for x, y in zip(words_a, words_b) if x != y) <= allowed:
        return True
    missing = 0
    for at in range(0, len(a) - PIECE + 1, PIECE):
        if b.find(a[at:at + PIECE], max(at - allowed, 0), at + PIECE + allowed) < 0:
            missing += 1
            if missing > allowed:
                return False
    start = _common_start(a, b)
    a, b = a[:start - 1 if start else None:-1], b[:start - 1 if start else None:-1]
    end = _common_start(a, b)
    return edits_between(a[end:], b[end:]) <= allowed


def within_edits(a: Column, b: Column, allowed: Column) -> Column:
    """Whether the lines ``a`` and ``b`` are at most ``allowed`` edits apart."""
    @F.pandas_udf("boolean")
    def within(a: pd.Series, b: pd.Series, allowed: pd.Series) -> pd.Series:
        return pd.Series([are_within_edits(*pair) for pair in zip(a, b, allowed.tolist())], dtype=bool)

    return within(a, b, allowed)


def _similar(pairs: DataFrame, documents: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts differ by few enough edits, as links (u, v)."""
    pairs = stored(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = _texts(documents, lines.select("line_id", "first").join(wanted, "line_id"))
    longer = F.greatest(F.length("line_a"), F.length("line_b"))
    return stored(pairs.join(texts.withColumnsRenamed({"line_id": "a", "line": "line_a"}), "a")
                  .join(texts.withColumnsRenamed({"line_id": "b", "line": "line_b"}), "b")
                  .where(within_edits(F.col("line_a"), F.col("line_b"), allowed_edits(longer)))
                  .select(F.col("a").alias("u"), F.col("b").alias("v")))


def _groups(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("line_id"), F.col("component").alias("group"))


def similar_lines(documents: DataFrame, places: DataFrame, lines: DataFrame) -> DataFrame:
    """(line_id, group) of the distinct ``lines`` (line_id, first) that are similar to another one."""
    members = stored(shared_keys(places))
    with_hubs = (members.where((F.col("line_id") != F.col("hub")) & near_lengths(F.col("line_id"), F.col("hub")))
                 .select(F.least("line_id", "hub").alias("a"), F.greatest("line_id", "hub").alias("b")).distinct())
    links = _similar(with_hubs, documents, lines)
    grouped = stored(members.join(_groups(links), "line_id", "left").select(
        "key", "line_id", F.coalesce("group", "line_id").alias("group")))
    several = grouped.groupBy("key").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one <> other")
    apart = candidate_pairs(stored(grouped.join(several.select("key"), "key", "left_semi")))
    return _groups(links.unionByName(_similar(apart, documents, lines)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(text_id, repeated): the positions of each document's lines that occur earlier, from 0."""
    places = stored(hashed_lines(documents))
    lines = stored(places.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "at", "text_id")).alias("first"),
        F.count(F.lit(1)).alias("times")))
    grouped = stored(lines.join(similar_lines(documents, places, lines), "line_id", "left")
                     .where((F.col("times") > 1) | F.col("group").isNotNull())
                     .select("line_id", "first", F.coalesce("group", "line_id").alias("group")))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    decided = grouped.join(kept, "group").select("line_id", "kept")
    return stored(places.join(decided, "line_id")
                  .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("at") != F.col("kept.at")))
                  .groupBy("text_id").agg(F.collect_set("at").alias("repeated")))


def without_repeated_lines(documents: DataFrame, removed: str | None = None) -> DataFrame:
    """The documents without lines that occur earlier, with their columns as they were.

    With ``removed``, a column of that name counts the lines taken out of each document.
    """
    text_id, repeated = (unused(documents, name) for name in ("found_text", "repeated"))
    joined = _with_found(documents, repeated_lines(documents.select("doc_id", "text")).toDF(text_id, repeated), text_id, "left")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(repeated, at))
    text = F.when(F.col(repeated).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in documents.columns if c != removed]
    if removed:
        columns.append(F.coalesce(F.size(repeated), F.lit(0)).alias(removed))
    return joined.select(*columns)
