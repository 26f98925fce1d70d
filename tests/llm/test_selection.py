"""Filter audit, byte-level BPE and importance sampling against plain versions; all texts are made up."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import byte_pairs, filter_audit, importance_sampling

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD = [None, "", "   ", "\n\n", "one", "ß 漢字   é", "\x1c it's\u0085 3² <|endoftext|>"]


NAMED = "alder birch cedar Elm FIR gorse hazel # iris".split()


def prose(seed, words):
    rng = random.Random(seed)
    invented = lambda: "".join(rng.choice("aeioubdkl") for _ in range(rng.randint(1, 5)))
    return " ".join(rng.choice(NAMED) if rng.random() < 0.1 else invented() for _ in range(words))


def corpus(spark, texts):
    """Documents in three sources, one row twice, one without an id, and columns named as operators might."""
    rows = [(i, t, [None, "", "a", "b"][i % 4], 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, "one", "a", 1, 2)],
                                 "doc_id long, text string, source string, part int, mask int")


def audited(documents, labels):
    """Filters applied one after another to plain rows, in every order."""
    known = {d: (q == 1, t == 1) for d, q, t in labels if d is not None}
    parts = {}
    for doc_id, text, source, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any(d is not None and doc_id is not None and d < doc_id and (t or "") == text for d, t, *_ in documents)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier}
        parts.setdefault(source or "", []).append(
            ({f for f, fail in fails.items() if fail}, *known.get(doc_id, (False, False))))
    for part, rows in parts.items():
        steps, removed_by = [], Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                removed_by[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                              sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)))
        yield from ((*s, removed_by[s[1][s[2] - 1]]) for s in steps)


def test_filter_steps_match_filtering_in_every_order(spark):
    texts = ODD + [prose(n, 10 * n) for n in range(1, 12)] + [prose(3, 60) + " #", prose(5, 70).upper(), "one", "ab " * 60] * 2
    documents = corpus(spark, texts)
    labels = [(n, n % 2, int(n % 3 == 0)) for n in range(0, len(texts), 2)] + [(None, 1, 1), (7, None, 1)]
    got = filter_audit.filter_interactions(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == sorted(audited([tuple(r) for r in documents.collect()], labels))
    empty = filter_audit.filter_interactions(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert empty.count() == 0 and empty.columns == got.columns


def test_one_swap_leads_from_each_filter_order_to_the_next():
    order, seen = list("ABCDE"), {"ABCDE"}
    for at in filter_audit.adjacent_swaps(5):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.add("".join(order))
    assert len(seen) == 120 == len(filter_audit.adjacent_swaps(5)) + 1


RANKS = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])
ENCODER = byte_pairs.Encoder(RANKS)
TIKTOKEN = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeinrst  \n\t\x1c\x85　'19²é漢ßñ!_#՘\U000323b0🙂"), max_size=40), max_size=5))
def test_ids_are_those_of_the_vocabulary(texts):
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ENCODER.encode(texts)] == [TIKTOKEN.encode_ordinary(t) for t in texts]


def test_long_pieces_are_merged_like_short_ones():
    rng = random.Random(1)
    for text in ["a" * 5000, " " * 3000 + "x", "漢字" * 900, "".join(rng.choice("abcdefgh") for _ in range(9000))]:
        assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == TIKTOKEN.encode_ordinary(text)


def test_every_text_decodes_to_its_bytes(spark):
    texts = ODD + [prose(n, 300) for n in range(5)]
    folder = os.environ["TOKENIZER_DIR"]
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.encoding_digests(corpus(spark, texts), folder).collect()}
    for doc_id, text in enumerate(texts):
        ids = TIKTOKEN.encode_ordinary(text or "")
        assert got[doc_id] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                               hashlib.sha256((text or "").encode()).hexdigest())
    assert byte_pairs.encoding_digests(corpus(spark, texts).limit(0), folder).count() == 0


def features(text):
    lower = "".join(c.lower() if c < "\x7f" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[at:at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1)]
    return words, [zlib.crc32(run.encode()) % 10000 for run in runs]


def test_draws_match_plain_hashing(spark):
    texts = ODD + [prose(n % 70, 5 + n % 40) for n in range(200)]
    target = ["alder birch " + prose(n, 30) for n in range(5)] + [None]
    documents = corpus(spark, texts).repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    scored = importance_sampling.importance_scores(documents, benchmark)
    got = importance_sampling.with_draw_ranks(scored).select("doc_id", "n_features", "weight", "score", "rank").collect()

    s, t = (Counter(b for text in side for b in features(text)[1])
            for side in ([r.text for r in documents.collect()], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    rows = []
    for row in documents.collect():
        words, buckets = features(row.text)
        name = f"42:{'' if row.doc_id is None else row.doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append((row.doc_id, len(buckets), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    fitting = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranked = [(*r[:4], n) for n, r in enumerate(fitting[:5 * len(fitting) // 100], 1)]
    assert sorted((tuple(r) for r in got if r.rank), key=lambda r: r[4]) == ranked and ranked
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted((r[:4] for r in rows), key=key)


def test_frequent_terms_change_no_bucket():
    words = importance_sampling.split_words(prose(1, 60) + " Ünder ONE-two")
    head = {w: zlib.crc32(w) for w in words[::2]} | {p: zlib.crc32(b" ".join(p)) for p in zip(words[::3], words[1::3])}
    assert (importance_sampling.feature_buckets(words, head) == importance_sampling.feature_buckets(words, {})).all()
    assert len(importance_sampling.feature_buckets([], head)) == 0


def test_nothing_is_drawn_from_nothing(spark):
    documents = corpus(spark, ODD)
    benchmark = documents.select("text").limit(0)
    few = importance_sampling.with_draw_ranks(importance_sampling.importance_scores(documents, benchmark))
    assert few.where("rank IS NOT NULL").count() == 0 and few.count() == documents.count()
    none = importance_sampling.with_draw_ranks(importance_sampling.importance_scores(documents.limit(0), benchmark))
    assert none.count() == 0
