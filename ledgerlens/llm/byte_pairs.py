"""Byte-level BPE: texts to token ids by merging the best-ranked neighbours, and ids back to bytes.

Each piece of the split pattern starts as single bytes. A segment tree over the byte positions holds
the rank of the pair that starts at each position, and in every inner node the smallest rank below it,
the leftmost of equals. Its root names the next merge. A merge changes the pairs of its live
neighbours only, which are updated along their paths to the root. A piece without spaces that is as
long as the whole text therefore takes n log n steps.

White space starts a new piece whatever stands before it, so texts are cut there first. The resulting
words repeat, and their ids come from a cache.

Defined cases: null and empty texts have no tokens; special tokens are ordinary text; an id that the
vocabulary lacks fails the decoding.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# White space in Unicode's sense; Python's own class has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CACHED_CHARACTERS = 3_000_000
# So many characters are encoded together; their new words are merged in groups of similar length.
_GROUP_CHARACTERS = 2_000_000
_PIECES_AT_ONCE = 8192
_SHORT_PIECE = 128

_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1


def read_ranks(folder: str) -> dict[bytes, int]:
    """The vocabulary's tokens with their ids, which are also the ranks of merges."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    leaves = 1 << (size - 1).bit_length()
    # Where the live part after the one that starts here starts, and the one before it.
    after, before = [*range(1, size + 1), size], [*range(-1, size)]

    def pair_at(start: int) -> int:
        """Rank and position in one number, so that the smallest is the leftmost of the best ranked."""
        second = after[start]
        rank = ranks.get(piece[start:after[second]]) if second < size else None
        return _NO_PAIR if rank is None else rank << 32 | start

    tree = [_NO_PAIR] * leaves + [pair_at(start) for start in range(size)] + [_NO_PAIR] * (leaves - size)
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != _NO_PAIR:
        start = tree[1] & _POSITION
        merged = after[start]
        after[start] = following = after[merged]
        before[following] = start
        changes = [(merged, _NO_PAIR), (start, pair_at(start))]
        if start:
            changes.append((before[start], pair_at(before[start])))
        for position, best in changes:
            node = leaves + position
            tree[node] = best
            while node > 1:
                sibling = tree[node ^ 1]
                if sibling < best:
                    best = sibling
                node >>= 1
                if tree[node] == best:
                    break
                tree[node] = best
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


def _splitter(letters: str = r"\p{L}", numbers: str = r"\p{N}"):
    """The vocabulary's split pattern over the given classes of letters and numbers."""
    import regex

    return regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+")


def _known_to_tiktoken(name: str) -> str:
    """The characters of a class by tiktoken's Unicode tables, which may be older than those of ``regex``."""
    import regex
    import tiktoken

    single_bytes = {bytes([byte]): byte for byte in range(256)}
    members = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}", mergeable_ranks=single_bytes, special_tokens={})
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return regex.escape(bytes(members.encode_ordinary(characters)).decode())


class MergeTrees:
    """The same merging for many short pieces at once: one row and one segment tree per piece, in numpy."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Every two tokens that together are a token, as one number, with the rank of the whole.
        self._width = len(ranks) + 1
        pairs = sorted((ranks[token[:cut]] * self._width + ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self._pairs, self._ranks = np.array([*pairs, (_NO_PAIR, _NO_PAIR)]).T.copy()

    def merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(piece) for piece in pieces])
        leaves = 1 << int(sizes.max() - 1).bit_length()
        characters = np.frombuffer(b"".join([piece.ljust(leaves, b"\0") for piece in pieces]), np.uint8)
        places = np.arange(leaves + 1)
        live = places < sizes[:, None]
        # Behind its end a piece has a token that pairs with nothing.
        tokens = np.full(live.shape, self._width - 1)
        tokens[:, :-1] = self._bytes[characters.reshape(-1, leaves)]
        tokens[~live] = self._width - 1
        after, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))

        def pairs_at(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
            pair = tokens[rows, starts] * self._width + tokens[rows, after[rows, starts]]
            found = np.searchsorted(self._pairs, pair)
            return np.where(self._pairs[found] == pair, self._ranks[found] << 32 | starts, _NO_PAIR)

        tree = np.full((len(pieces), 2 * leaves), _NO_PAIR)
        rows, starts = np.nonzero(live[:, 1:])
        tree[rows, leaves + starts] = pairs_at(rows, starts)
        for level in (1 << depth for depth in reversed(range(leaves.bit_length() - 1))):
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(-1, level, 2).min(axis=2)
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            starts = best & _POSITION
            merged = after[rows, starts]
            following = after[rows, merged]
            tokens[rows, starts] = best >> 32
            live[rows, merged] = False
            after[rows, starts], before[rows, following] = following, starts
            tree[rows, leaves + merged] = _NO_PAIR
            # The first part has none before it; its own pair is then looked up twice.
            changed = np.concatenate([starts, np.where(starts > 0, before[rows, starts], starts)])
            twice = np.concatenate([rows, rows])
            tree[twice, leaves + changed] = pairs_at(twice, changed)
            nodes, thrice = leaves + np.concatenate([changed, merged]), np.concatenate([twice, rows])
            for _ in range(leaves.bit_length() - 1):
                nodes >>= 1
                tree[thrice, nodes] = np.minimum(tree[thrice, 2 * nodes], tree[thrice, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]
        ids, ends = tokens[live].astype("<u4").tobytes(), np.cumsum(live.sum(axis=1)) * 4
        return (ids[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist()))


class Encoder:
    """Ids of texts, as little-endian unsigned 32-bit integers, with a bounded cache of words."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._trees = ranks, MergeTrees(ranks)
        self._split, self._exact_split = _splitter(), None
        self._known: dict[str, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [_WORD.findall(text) for text in texts]
        if self._held > _CACHED_CHARACTERS:
            self._known.clear()
            self._held = 0
        unknown = set().union(*words).difference(self._known)
        self._held += sum(map(len, unknown))
        self._learn(unknown)
        return [b"".join(map(self._known.__getitem__, found)) for found in words]

    def _learn(self, words: set[str]) -> None:
        pieces = {word: self._pieces(word) for word in words}
        by_length = defaultdict(list)
        for piece in {piece for found in pieces.values() for piece in found}.difference(self._known):
            encoded = piece.encode()
            if encoded in self._ranks or len(encoded) > _SHORT_PIECE:
                self._known[piece] = np.array(merge_piece(encoded, self._ranks), "<u4").tobytes()
            else:
                by_length[(len(encoded) - 1).bit_length()].append((piece, encoded))
        for alike in by_length.values():
            for at in range(0, len(alike), _PIECES_AT_ONCE):
                part = alike[at:at + _PIECES_AT_ONCE]
                self._known.update(zip([piece for piece, _ in part], self._trees.merge([e for _, e in part])))
        self._known.update((word, b"".join([self._known[piece] for piece in found])) for word, found in pieces.items())

    def _pieces(self, word: str) -> list[str]:
        # Only characters that Python's Unicode tables lack can be in different classes.
        if word.isascii() or "Cn" not in map(unicodedata.category, word):
            return self._split.findall(word)
        if self._exact_split is None:
            self._exact_split = _splitter(_known_to_tiktoken("L"), _known_to_tiktoken("N"))
        return self._exact_split.findall(word)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts with about ``_GROUP_CHARACTERS`` together."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= _GROUP_CHARACTERS:
            yield group
            group, held = [], 0
    yield group


def token_ids(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """(doc_id, ids) of all ``documents`` (doc_id, text), the ids as little-endian unsigned 32-bit integers.

    ``tokenizer_folder`` must exist on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(tokenizer_folder))
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = pa.array((i for group in _groups(texts) for i in encoder.encode(group)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decoded(ids: Column, tokenizer_folder: str) -> Column:
    """The bytes that a column of ids stands for."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in read_ranks(tokenizer_folder).items()}
        for batch in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in batch],
                            dtype=object)

    return F.pandas_udf(decode, "binary")(ids)


def encoding_digests(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Per document: its number of tokens, a digest of the ids and one of the bytes decoded from them."""
    return token_ids(documents, tokenizer_folder).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), tokenizer_folder), 256).alias("decoded_sha256"))
