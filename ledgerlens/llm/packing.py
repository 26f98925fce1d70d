"""Packing documents into training sequences of fixed length, lexical neighbours together.

Documents are tokenized and cut where a sequence is full. Full windows of a long document stand
alone; what remains of each document is a fragment. Documents of the whole corpus are first brought
together by their most telling term, common terms in several groups. The fragments of a shard, a
bounded run of such neighbours, form a BM25 inverted index. Each seed fragment asks it for its
unused neighbours, which fill the seed's window greedily; the last one is cut to fit and its rest
stays in the index. Shards are packed independently.

A shard's last window is cut into sequences whose lengths are powers of two instead of being
padded, so no padding is left.

Defined cases: a null or empty text is the end token alone; repeated rows are packed once per row.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import require_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# A shard ends at whichever comes first; together they bound a task's memory.
SHARD_DOCUMENTS = 4096
SHARD_TOKENS = 4_000_000

# Documents with one telling term are dealt in groups of about this size, so that no task gets them all.
GROUP_DOCUMENTS = 256

QUERY_TERMS = 16
NEIGHBOURS = 32
K1, B = 1.2, 0.75

PIECES = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"
# White space with a space inside it: there a space is not always the start of a new piece.
_WIDE_SPACE = re.compile(r"\s \s|\s \Z")
_CACHED_WORDS = 300_000


class WordTokenizer:
    """Byte-level BPE ids of whole texts, as little-endian unsigned 32-bit integers.

    In this vocabulary no token reaches across a space, so a text's ids are those of its words, each
    with the space before it. Words repeat, so most come from a cache. The few texts with unusual
    white space or the special token go through the tokenizer as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
            pairs = [line.split() for line in ranks]
        self._words = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, special_tokens={},
                                        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self._whole_texts = os.path.join(folder, "byte_bpe_50k.json")
        self._cache: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = np.array(self._words.encode_ordinary(word), dtype="<u4").tobytes()
        if len(self._cache) >= _CACHED_WORDS:
            self._cache.clear()
        self._cache[word] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        if isinstance(self._whole_texts, str):
            from tokenizers import Tokenizer

            self._whole_texts = Tokenizer.from_file(self._whole_texts)
        return np.array(self._whole_texts.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _SPECIAL in text or _WIDE_SPACE.search(text):
            return self._encode_whole(text)
        known, unknown = self._cache.get, self._word
        first, *rest = text.split(" ")
        ids = [known(word) or unknown(word) for word in map(" ".__add__, rest)]
        return b"".join([known(first) or unknown(first), *ids])


class FragmentIndex:
    """A BM25 inverted index over the tokens of a shard's fragments."""

    def __init__(self, fragments: list[np.ndarray]):
        count = len(fragments)
        lengths = np.array([len(f) for f in fragments])
        owner = np.repeat(np.arange(count), lengths)
        pairs = np.concatenate(fragments).astype(np.int64) * count + owner
        pairs, frequency = np.unique(pairs, return_counts=True)
        terms, self.owners = pairs // count, pairs % count
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
        self.bounds = np.r_[starts, len(terms)]
        in_documents = np.diff(self.bounds)
        idf = np.log1p((count - in_documents + 0.5) / (in_documents + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        term = np.repeat(np.arange(len(starts)), in_documents)
        self.weights = idf[term] * frequency * (K1 + 1) / (frequency + norm[self.owners])
        # Each fragment's query: the terms that weigh most in it.
        order = np.lexsort((-self.weights, self.owners))
        first = np.searchsorted(self.owners[order], np.arange(count + 1))
        self.queries = [term[order[a:min(a + QUERY_TERMS, b)]] for a, b in zip(first, first[1:])]
        self.count = count

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The best unused fragments for a seed, best first; ties go to the earlier fragment."""
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.queries[seed]]
        scores = np.bincount(np.concatenate([self.owners[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), self.count) * unused
        found = np.flatnonzero(scores)
        if len(found) > NEIGHBOURS:
            found = found[np.argpartition(-scores[found], NEIGHBOURS)[:NEIGHBOURS]]
        return found[np.lexsort((found, -scores[found]))]


def pack_shard(documents: list[np.ndarray], size: int = SEQUENCE_TOKENS) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences over a shard's token arrays, each a list of (document, start, length) without gaps."""
    begins = []
    for number, ids in enumerate(documents):
        full = len(ids) // size * size
        for start in range(0, full, size):
            yield [(number, start, size)]
        begins.append(full)
    rests = [n for n, ids in enumerate(documents) if len(ids) > begins[n]]
    if not rests:
        return
    index = FragmentIndex([documents[n][begins[n]:] for n in rests])
    left = np.array([len(documents[n]) - begins[n] for n in rests])
    unused = np.ones(len(rests), dtype=bool)
    following = 0
    while True:
        while following < len(rests) and not unused[following]:
            following += 1
        if following == len(rests):
            return
        seed, room, window = following, size, []

        def take(fragment: int, length: int) -> None:
            nonlocal room
            number = rests[fragment]
            window.append((number, len(documents[number]) - int(left[fragment]), length))
            left[fragment] -= length
            unused[fragment] = left[fragment] > 0
            room -= length

        take(seed, int(left[seed]))
        while room:
            near = index.neighbours(seed, unused)
            if not len(near):
                near = np.flatnonzero(unused[following:])[:NEIGHBOURS] + following
            if not len(near):
                break
            for fragment in near:
                if left[fragment] <= room:
                    take(fragment, int(left[fragment]))
            if room and unused[near].any():
                take(near[unused[near]][0], room)
        yield from [window] if not room else _powers_of_two(window)


def _powers_of_two(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces of an unfilled window as sequences whose lengths are powers of two, longest first."""
    pieces, total = list(reversed(window)), sum(length for _, _, length in window)
    for power in reversed(range(total.bit_length())):
        room, sequence = total & 1 << power, []
        while room:
            number, start, length = pieces.pop()
            used = min(length, room)
            if used < length:
                pieces.append((number, start + used, length - used))
            sequence.append((number, start, used))
            room -= used
        if sequence:
            yield sequence


def _term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct terms, without its end token, and how often each occurs."""
    return np.unique(ids[:-1], return_counts=True)


class TellingTerms:
    """Finds the term that weighs most in a document among those that others have too."""

    def __init__(self, frequencies: dict[int, int], documents: int):
        """``frequencies`` has the number of documents, of all ``documents``, in which each term occurs."""
        self.weights = np.zeros(1 + max(frequencies, default=0))
        self.weights[list(frequencies)] = list(frequencies.values())
        self.weights = np.where(self.weights > 1, np.log1p((documents - self.weights + 0.5) / (self.weights + 0.5)), 0)

    def find(self, terms: np.ndarray, counts: np.ndarray) -> int:
        """The telling term, or -1 if no other document has any of the terms."""
        weights = self.weights[terms] * np.sqrt(counts)
        return int(terms[weights.argmax()]) if weights.any() else -1


def _documents_per_term(tokenized: DataFrame, terms_of: Callable[[np.ndarray], np.ndarray | int]) -> dict[int, int]:
    """In how many documents ``terms_of`` their ids has each term; at most one entry per token of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            terms = [np.atleast_1d(terms_of(_ids(ids))) for ids in batch.column(0)]
            if terms:
                found.update(dict(zip(*(part.tolist() for part in np.unique(np.concatenate(terms), return_counts=True)))))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["term", "documents"])

    counted = tokenized.select("ids").mapInArrow(count, "term long, documents long")
    return {row.term: row.total for row in counted.groupBy("term").agg(F.sum("documents").alias("total")).collect()}


def _ids(stored: pa.Scalar) -> np.ndarray:
    return np.frombuffer(stored.as_py(), "<u2")


def _tokenized(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """(doc_id, token ids with the end token) of each batch's documents."""
    tokenizer, end = WordTokenizer(folder), np.array([END_TOKEN], dtype="<u4").tobytes()
    for batch in batches:
        yield [(doc_id.as_py(), np.frombuffer(tokenizer.encode(text.as_py() or "") + end, dtype="<u4"))
               for doc_id, text in zip(batch.column(0), batch.column(1))]


def related_together(documents: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids) of all ``documents`` (doc_id, text), those with the same telling term side by side."""
    require_checkpoint_dir(documents.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tokenized(folder, batches):
            # The vocabulary has fewer than 65,536 tokens, so two bytes hold an id.
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows], pa.int64()), pa.array(
                [ids.astype("<u2").tobytes() for _, ids in rows], pa.binary())], ["doc_id", "ids"])

    # Tokenizing takes most of the time, and the ids are read three times.
    tokenized = documents.mapInArrow(tokenize, "doc_id long, ids binary").checkpoint()
    frequencies = _documents_per_term(tokenized, np.unique)
    # Every document has the end token.
    terms = TellingTerms(frequencies, frequencies.get(END_TOKEN, 0))
    groups = {term: math.ceil(count / GROUP_DOCUMENTS) for term, count in _documents_per_term(
        tokenized, lambda ids: terms.find(*_term_counts(ids))).items()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), _ids(ids)) for doc_id, ids in zip(batch.column(0), batch.column(1))]
            found = [terms.find(*_term_counts(ids)) for _, ids in rows]
            # Dealt by content, so that a repeated task deals its rows alike.
            parts = [zlib.crc32(ids.tobytes(), (doc_id or 0) & 0xFFFFFFFF) % groups[term]
                     for term, (doc_id, ids) in zip(found, rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ids.astype("<u4").tobytes() for _, ids in rows], pa.binary()),
                 pa.array(found, pa.int64()), pa.array(parts, pa.int64())], ["doc_id", "ids", "term", "part"])

    return (tokenized.mapInArrow(keyed, "doc_id long, ids binary, term long, part long")
            .repartition("term", "part").sortWithinPartitions("term", "part", "doc_id").select("doc_id", "ids"))


def _pack_partition(size: int, shard_documents: int, shard_tokens: int):
    def packed(ids: list, tokens: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        rows = []
        for pieces in pack_shard(tokens, size):
            offset = 0
            for number, start, length in pieces:
                rows.append((ids[number], start, tokens[number][start:start + length].tobytes(), len(tokens[number]),
                             sequence, offset))
                offset += length
            sequence += 1
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names), sequence

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, document in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append(np.frombuffer(document.as_py(), dtype="<u4"))
                held += len(tokens[-1])
                if len(ids) == shard_documents or held >= shard_tokens:
                    result, sequence = packed(ids, tokens, sequence)
                    yield result
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return pack


def pack_documents(documents: DataFrame, tokenizer_folder: str, size: int = SEQUENCE_TOKENS,
                   shard_documents: int = SHARD_DOCUMENTS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece of a document: (doc_id, start, ids, doc_tokens, sequence_id, offset).

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the document's tokens before
    the piece and ``offset`` the sequence's. ``tokenizer_folder`` must exist on every executor.
    """
    related = related_together(documents.select(F.col("doc_id").cast("long"), "text"), tokenizer_folder)
    return related.mapInArrow(_pack_partition(size, shard_documents, shard_tokens), PIECES)


def packed_pieces(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pack_documents(documents, tokenizer_folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
