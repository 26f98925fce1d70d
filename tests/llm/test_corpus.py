"""Corpus operators on small tables built here, odd rows included; all texts are made up."""

import hashlib
import itertools
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat, decontamination, line_dedup, near_duplicates, packing, page_text, quality, surrogates, toxicity,
    vector_search)

WORDS = [a + b + c for a, b, c in itertools.product("bdklmnrst", "aeiou", "lmnrs")]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, texts):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, first string, words long")


ODD = [None, "", "   ", "\n\n", "one", "ß 漢字   é"]


def test_chat_reads_back_every_turn(spark):
    marks = "<|im_end|>\n<|im_start|>user\n </s>[INST] <\\|im_sep|> [/INST] <<SYS>> <\\<SYS>>"
    rows = [(1, 0, "user", marks), (1, 1, "user", "again"), (1, 2, "assistant", marks), (1, 3, "assistant", None),
            (1, 3, "assistant", None), (2, None, None, "x"), (None, 1, "a\nb", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(turns).withColumn(
        "turns", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for c, _, r, t in rows if c == 1]
    assert got[1].loss == marks and "".join(s.text for s in got[1].segments) == got[1].formatted
    assert got[1].formatted.count(chat.TURN_START) == 2
    assert [tuple(t) for t in got[None].turns] == [("a\nb", "")]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_benchmark_passages_match_a_plain_search(spark):
    items = [prose(1, 30), prose(2, 12), "short item here", None, "", "..."]
    texts = ODD + [prose(3, 20) + " " + items[0].upper() + "! " + prose(4, 5), "a, short. ITEM here b", items[1][:40]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(c.lower() if c < "\x7f" else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in enumerate(items):
        for at in range(max(1, len(split(text)) - 9) if split(text) else 0):
            windows[tuple(split(text)[at:at + 10])].add(item)
    want = []
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for at, size in itertools.product(range(len(words)), range(1, 11)):
            if found := windows.get(tuple(words[at:at + size])) if at + size <= len(words) else None:
                hit |= set(range(at, at + size))
                names |= found
        digest = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        want.append((i, len(words), len(hit), len(names), digest, bool(hit)))
    documents = table(spark, texts)
    assert [tuple(r) for r in decontamination.benchmark_overlap(documents, benchmark).orderBy("doc_id").collect()] == want
    parts = decontamination.with_benchmark_hits(documents, benchmark, words_per_part=10)
    assert [r[0] for r in parts.orderBy("doc_id").select(decontamination.hit_words(F.col("benchmark_hits"))).collect()] == [
        w[2] for w in want]
    clean = decontamination.without_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(not w[5] for w in want)
    assert decontamination.benchmark_overlap(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = prose(6, 80).split()
    texts = ODD + ["one", prose(7, 50), prose(7, 50).upper()]
    for _ in range(70):  # a list longer than the pairing takes
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(80)] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), g, i == g) for i, g in enumerate(group)]


def test_lines_stay_at_their_first_occurrence(spark):
    line = prose(8, 120)
    edited = line.replace(line.split()[60], "changed", 1)
    texts = [None, "", f"{line}\n\nown", f"other\n{line.upper()}!\n\n***", f"{line}", prose(9, 40)]
    documents = table(spark, texts)
    got = line_dedup.without_repeated_lines(documents, "removed").orderBy("doc_id").collect()
    assert [(r.text, r.removed) for r in got] == [
        (None, 0), ("", 0), (texts[2], 0), ("other\n\n***", 1), ("", 1), (texts[5], 0)]
    assert line_dedup.without_repeated_lines(table(spark, [line, edited])).where("text = ''").count() == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("words", [2, 4, 5, 7, 10, 20, 40])
def test_similar_lines_of_any_length_are_found(spark, words):
    rng = random.Random(words)
    lines = []
    for seed in range(20):
        line = prose(1000 * words + seed, words).split()
        copy, at = list(line), rng.randrange(words)
        copy[at] = rng.choice(WORDS) if words > 7 else copy[at][:-1] + "x"
        lines += [" ".join(line), " ".join(copy)]
    lines = sorted(set(lines))
    want = {(a, b) for a, b in itertools.combinations(lines, 2)
            if abs(len(a) - len(b)) * 10 <= max(len(a), len(b)) and edit_distance(a, b) <= max(len(a), len(b)) * 10 // 100}
    documents = table(spark, lines)
    places = line_dedup.hashed_lines(documents)
    ids = {r.line_id: lines[r.doc_id] for r in places.collect()}
    members = line_dedup.shared_keys(places).withColumn("group", F.col("line_id"))
    found = {tuple(sorted((ids[r.a], ids[r.b]))) for r in line_dedup.candidate_pairs(members).collect()}
    assert want <= found and (want or words == 2)


@pytest.mark.parametrize("kind, size", [("words", n) for n in (4, 8, 14, 20, 30, 60, 150)] + [("signs", 30), ("signs", 300)])
def test_lines_with_scattered_typos_share_keys(spark, kind, size):
    # Typos in a third of the characters that may differ; "signs" stands for scripts without spaces.
    rng, pairs = random.Random(size), []
    signs = [chr(0x4E00 + n) for n in range(2000)]
    invented = ["".join(rng.choices("aeiounrstl", k=rng.choice((2, 3, 4, 5, 6, 7, 8, 9)))) for _ in range(3000)]
    for _ in range(200):
        line = " ".join(rng.choices(invented, k=size)) if kind == "words" else "".join(rng.choices(signs, k=size))
        copy = list(line)
        for at in rng.sample([n for n, c in enumerate(line) if c != " "], max(1, len(line) // 30)):
            copy[at] = rng.choice(signs if kind == "signs" else "bcdfghkm")
        pairs.append((line, "".join(copy)))
    met = F.arrays_overlap(line_dedup.line_keys(F.col("a")), line_dedup.line_keys(F.col("b")))
    assert spark.createDataFrame(pairs, "a string, b string").where("length(a) >= 10").agg(
        F.avg(met.cast("int"))).first()[0] >= 0.9


def test_early_decisions_on_similar_lines_equal_the_full_edit_distance(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(600):
        words = ["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 40))]
        other = list(" ".join(words))
        for _ in range(rng.randint(0, max(1, len(other) // 6))):
            at = rng.randrange(len(other) + 1)
            other[at:at + rng.randint(0, 1)] = rng.choice(["", "x", " ", "yz"])
        pairs.append((" ".join(words), " ".join("".join(other).split())))
    frame = spark.createDataFrame(pairs, "a string, b string")
    allowed = line_dedup.allowed_edits(F.greatest(F.length("a"), F.length("b")))
    early = line_dedup.within_edits(F.col("a"), F.col("b"), allowed)
    near = line_dedup.near_lengths(line_dedup.line_id(F.col("a")), line_dedup.line_id(F.col("b")))
    rows = frame.select(early.alias("early"), near.alias("near"), (F.levenshtein("a", "b") <= allowed).alias("full")).collect()
    assert all(row.early == row.full for row in rows)
    assert all(row.near for row in rows if row.full)
    assert 100 < sum(row.full for row in rows) < 500


def test_groups_of_similar_lines_match_brute_force(spark):
    rng, lines = random.Random(3), []
    for seed in range(12):
        for _ in range(rng.choice((1, 2, 12))):
            words = prose(seed, 24).split()
            for at in rng.sample(range(24), rng.choice((0, 1, 1, 2))):
                words[at] = rng.choice(WORDS)
            lines.append(" ".join(words))
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        if edit_distance(lines[a], lines[b]) * 10 <= max(len(lines[a]), len(lines[b])):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    documents = table(spark, lines).withColumnsRenamed({"first": "repeated", "words": "found_id"})
    got = line_dedup.without_repeated_lines(documents).orderBy("doc_id").collect()
    assert [r.text for r in got] == [line if group[n] == n else "" for n, line in enumerate(lines)]
    assert line_dedup.without_repeated_lines(documents.limit(0)).columns == documents.columns
    assert line_dedup.without_repeated_lines(documents.limit(0)).count() == 0


def test_texts_stay_where_they_are_while_lines_leave_them(spark, monkeypatch):
    documents = table(spark, [f"{prose(1, 30)}\n{prose(n, 30)}" for n in (2, 3, 4)])
    few = line_dedup.without_repeated_lines(documents)
    assert "Exchange hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(line_dedup, "BROADCAST_DOCUMENTS", 0)
    many = line_dedup.without_repeated_lines(documents)
    assert sorted(few.collect()) == sorted(many.collect())
    assert few.where("instr(text, '\n') = 0").count() == 2


def test_edits_are_counted_as_by_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ("".join(rng.choices("ab é漢", k=rng.randint(0, 40))) for _ in range(2))
        for other in (b, a[:10] + b[:3] + a[12:]):
            edits = edit_distance(a, other)
            assert line_dedup.edits_between(a, other) == edits
            assert [line_dedup.are_within_edits(a, other, n) for n in (edits - 1, edits)] == [False, True]


def test_lines_at_exactly_the_least_similarity_are_one(spark):
    # 10, 20 and 100 characters with 1, 2 and 10 of them changed.
    pairs = [("abcde fghi", "abcde fghx"), ("bade kilo menu sorta", "bade kilo menu sorxx"),
             (f"{'word ' * 18}abcdefghij", f"{'word ' * 18}klmnopqrst")]
    for pair in pairs:
        assert [r.text for r in line_dedup.without_repeated_lines(table(spark, pair)).orderBy("doc_id").collect()] == [
            pair[0], ""]


def test_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + [prose(10, 3000), "a   b \n  c  ", "<|endoftext|> x", "it's 3² = 9_", *(prose(n, 200) for n in range(9))]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, texts).coalesce(1), folder, shard_documents=8).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
    pieces["length"] = pieces.ids.map(len) // 4
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() in {1 << n for n in range(12)}


def test_related_documents_of_distant_partitions_share_sequences(spark):
    # Ten topics, each with a word of its own, in turn over eight partitions.
    topics = "harbour violin glacier pepper castle rocket spider marble cotton tunnel".split()
    texts = [prose(n, 30) + f" {topics[n % 10]}" * 12 for n in range(400)]
    documents = table(spark, texts).repartitionByRange(8, "doc_id")
    order = [r.doc_id % 10 for r in packing.related_together(documents, os.environ["TOKENIZER_DIR"]).collect()]
    assert sum(a == b for a, b in zip(order, order[1:])) > 0.8 * len(order)
    pieces = packing.pack_documents(documents, os.environ["TOKENIZER_DIR"], size=512, shard_documents=50).toPandas()
    assert set(pieces.doc_id) == set(range(400))
    shared = pieces.groupby("sequence_id").doc_id.agg(list)
    pairs = [(a, b) for ids in shared for a, b in itertools.combinations(ids, 2)]
    assert sum(a % 10 == b % 10 and a // 50 != b // 50 for a, b in pairs) > 0.5 * len(pairs)


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-2, 3, 40).astype(float).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 40), (903, [1.0, 2.0]), (None, [1.0] * 40)]
    frame = vector_search.quantized(spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>"))
    got = vector_search.exact_top_k(frame.where("vec_id % 50 = 0"), frame, 5, query_block=3, candidate_block=60)
    matrix = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    want = []
    for query in range(0, 200, 50):
        best = sorted((-int(s), i) for i, s in enumerate(matrix @ matrix[query]) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Home</nav><div class='ad'>Buy this now</div><article><h1>Title</h1><p>One <b>two</b>\n three<br>four"
     "<div class='ad'>Buy</div><p>x &lt; y</article><footer>(c)</footer>", "Title\nOne two three four\nx < y"),
    ("<article><p>Kept.</p><section id=comments><p>First!</p></section><form>Name</form></article>", "Kept."),
    ("<script>var a = '<p>no</p>'</script><main><p>cut off he", "cut off he"),
    ("<article><p>whole</p><foo", "whole"),
    ("<div class='layout with-sidebar'><p>Top</p><article><p>Kept.</p></article></div><p>End</p>", "Kept."),
    ("<article><p>wo<!-- x -->rd</p></article>", "word"),
    ("<article><p>One <span class='ad'>Buy</span> line.</p><div class='related'><article>Next</article></div></article>",
     "One line.")])
def test_page_text(html, text):
    assert page_text.main_text(html) == text


def test_page_text_without_article_mark_keeps_short_passages():
    long, closing = "A sentence of the text. " * 30, "That is how the story ended."
    advert = "<div class='ad'>Buy</div>"
    page = f"<div>Home</div><nav>Menu</nav><p>{long}</p>{advert}<p>Short.</p>{advert}<p>{long}</p>{advert}<p>{closing}</p><nav>x</nav><div>Top</div>"
    assert page_text.main_text(page) == "\n".join([long.strip(), "Short.", long.strip(), closing])


def test_surrogates_keep_type_and_identity(spark):
    text = "Mrs. Ann Lee ann@mail.test, +1 (988) 555-2485 or +1-988-555-2485, 10.1.2.3 and Herr Иван Петров"
    documents = table(spark, [text, "again ANN@mail.test", None, "", "nothing"])
    rows = surrogates.with_surrogates(documents, "key", "found").orderBy("doc_id").collect()
    assert [r.found for r in rows] == [6, 1, 0, 0, 0] and rows[2].text is None and rows[4].text == "nothing"
    new = rows[0].text
    assert not re.search("Lee|ann@|555|10.1.2.3|Петров", new)
    email = re.search(r"\S+@example.org", new)[0]
    assert rows[1].text == f"again {email}"
    one, other = re.search(r"(\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d-\d{3}-\d{3}-\d{4})", new).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", other)
    assert re.search(r"Herr [А-Я][а-я]+ [А-Я]", new)


def test_a_person_has_one_surrogate_with_and_without_title(spark):
    texts = ["Mr John Lee met Mr. Lee. Later John Lee left; Lee's car and John stayed, Leeds too.", "Mr Lee", "Lee"]
    first, other, plain = [r.text for r in surrogates.with_surrogates(table(spark, texts), "key").orderBy("doc_id").collect()]
    given, surname = re.match(r"Mr (\w+) (\w+) met", first).groups()
    assert first == (f"Mr {given} {surname} met Mr. {surname}. Later {given} {surname} left; "
                     f"{surname}'s car and {given} stayed, Leeds too.")
    assert other == f"Mr {surname}" and plain == "Lee" and not {given, surname} & {"John", "Lee"}


def test_tokens_in_capitals_are_replaced_in_capitals(spark):
    token = "9233A8EC" * 5  # made up for the test
    rows = surrogates.with_surrogates(table(spark, [f'TOKEN = "{token}"', token.lower()]), "key").orderBy("doc_id").collect()
    new = re.fullmatch(r'TOKEN = "([0-9A-F]{40})"', rows[0].text)[1]
    assert new != token and rows[1].text == new.lower()


def test_surrogates_are_drawn_again_when_taken(spark):
    few = [f"card 1{n:012d}" for n in range(40)] + [f"{n}.{n}.{n}.{n}" for n in range(40)]
    texts = [r.text for r in surrogates.with_surrogates(table(spark, few), "key").collect()]
    assert len(set(texts)) == len(few) and not set(texts) & set(few)


def test_toxicity_learns_terms_and_their_misspellings(spark):
    texts = [prose(n, 40) + (" you gromple fool" if n % 4 == 0 else "") for n in range(400)]
    documents = table(spark, texts + ODD)
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    matcher = toxicity.Matcher({entry for entry, _ in model.weights})
    score = lambda text: toxicity.score_text(text, matcher, model)
    assert score(texts[0]) > 0.9 and score(texts[1]) < 0.1 and score("") < 0.3
    assert score(prose(1, 20) + " you grommple") > score(prose(1, 20))
    assert score('he said the word "gromple" again') < score("you are a gromple again and again")
    assert toxicity.fit_toxicity(documents, labels.limit(0)).weights == {}


def test_quality_tells_junk_without_labels(spark):
    fine = [prose(n, 80).capitalize() + "." for n in range(200)]
    junk = [" ".join(w + "###" for w in prose(n, 60).split()) for n in range(20)] + [
        (prose(n, 4) + " ") * 30 for n in range(20)] + [prose(n, 60).upper() + "!!" for n in range(20)]
    documents = table(spark, fine + junk + ODD)
    kept = {r.doc_id for r in quality.without_junk(documents).collect()}
    assert len(kept & set(range(200))) >= 195 and len(kept & set(range(200, 260))) <= 5
    assert kept >= set(range(260, 260 + len(ODD)))
    assert quality.without_junk(documents.limit(0)).columns == documents.columns


def test_a_small_share_still_samples_some_texts():
    assert quality.sampled_hashes(1e-15) == 1 and quality.sampled_hashes(3) == quality.SAMPLE_HASHES


def test_columns_named_like_temporary_ones_are_kept(spark):
    documents = spark.createDataFrame([(1, prose(1, 60), 5, 6, 7)],
                                      "doc_id long, text string, junk int, benchmark_hits int, kept_id int")
    benchmark = spark.createDataFrame([(1, prose(2, 20))], "item_id long, text string")
    for kept in (quality.without_junk(documents), near_duplicates.without_near_duplicates(documents),
                 decontamination.without_benchmark_passages(documents, benchmark)):
        assert kept.columns == documents.columns and tuple(kept.first())[2:] == (5, 6, 7)
