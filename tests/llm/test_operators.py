"""Corpus operators on small made-up rows, against brute force, libraries or round trips."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from envmart.llm import (
    decontamination, language_id, licenses, lm_scoring, mixing, near_duplicates, nearest, sharding, token_counts, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, lang string"


def made_up_text(rng, n):
    parts = ["ta", "ri", "mo", "ne", "lu", "so"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts with copies, near copies, nulls, empty texts and repeated rows."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(1, 120)) for _ in range(60)]
    for k in range(0, 40, 2):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), texts[k].upper()]
    texts += [None, "", " \t\n", "a", "A", "a b", "..."]
    rows = [(k, t, rng.choice(["x", "y", None]), "en") for k, t in enumerate(texts)]
    rows += rows[:3]
    return rows, spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    return WORD.findall((text or "").translate(lower))


def test_near_duplicates_equal_brute_force(corpus, nothing):
    rows, docs = corpus
    sets = []
    for row in rows:
        w = words_of(row[1])
        sets.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    group = [r[0] for r in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.grouped(docs, 3, 90).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (row[0], len(s), g) for row, s, g in zip(rows, sets, group)
    )
    assert near_duplicates.grouped(nothing, 3, 90).count() == 0


def test_signature_trees_find_all_similar_pairs():
    rng = np.random.default_rng(1)
    base = [rng.integers(0, 5000, 80) for _ in range(12)]
    sets = [np.unique(np.append(base[k % 12][: 80 - k % 9], rng.integers(0, 5000, k % 5))).astype(np.uint64) for k in range(150)]
    bitmaps, sizes = near_duplicates._bitmaps(sets), np.array([len(s) for s in sets])
    tree = near_duplicates.SignatureTree(bitmaps, sizes)
    found = set(zip(*(x.tolist() for x in tree.join(tree, 80))))
    plain = [set(s.tolist()) for s in sets]
    assert found == {(a, b) for a in range(150) for b in range(150) if 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b])}


def test_one_of_each_group_stays(corpus):
    rows, docs = corpus
    kept = [r.doc_id for r in near_duplicates.deduplicated(docs.withColumnRenamed("lang", "component")).collect()]
    groups = {r.component for r in near_duplicates.grouped(docs, 5, 80).where("n_shingles > 0").collect()}
    assert len(kept) == len(set(kept)) == len(groups) + sum(not words_of(r[1]) for r in rows)
    assert {r[0] for r in rows if not words_of(r[1])} <= set(kept)


def test_language_model_equals_counts(corpus, nothing):
    rows, docs = corpus
    trains = docs.doc_id % 3 != 0
    tokens = [words_of(r[1]) + [None] for r in rows]
    counts = Counter(t for r, ts in zip(rows, tokens) if r[0] % 3 for t in ts)
    n, total = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    found = lm_scoring.scored(docs, trains).collect()
    want = Counter((r[0], len(ts), sum(counts[t] > 0 for t in ts), n, round(sum(math.log10((counts[t] + 1) / total) for t in ts), 6))
                   for r, ts in zip(rows, tokens))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert lm_scoring.scored(nothing, nothing.doc_id % 3 != 0).count() == 0


def test_token_counts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    model, words = SentencePieceProcessor(model_file=path), token_counts.Transducer(token_counts.read_ranks(path))
    rng = random.Random(2)
    letters = " ▁ \n\tab eéñ漢字\U0001f600ка.,01<s></s><0x0A>the ing\x00"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 50)))
        want = len(model.encode(text))
        assert token_counts.count_tokens(text, words) == want
        assert token_counts.count_tokens(text, words, rng.randint(1, 9)) == want


def test_leaks_equal_semi_global_alignment():
    rng = random.Random(3)
    items = [made_up_text(rng, rng.randint(8, 25)) for _ in range(8)]
    texts = []
    for _ in range(60):
        letters = list(rng.choice(items))
        for _ in range(rng.randint(0, len(letters) // 12)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "q", "zz"])
        texts.append(made_up_text(rng, rng.randint(0, 9)) + " " + "".join(letters) + " end")

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for x in item:
            new = [row[0] + 1]
            for k, y in enumerate(text):
                new.append(min(row[k] + (x != y), row[k + 1] + 1, new[k] + 1))
            row = new
        return min(row)

    index = decontamination.ItemIndex(list(range(8)), items)
    data = [t.encode() for t in texts]
    found = index.leaks(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for text, own in zip(texts, found):
        want = {k: distance(item, text) for k, item in enumerate(items)}
        assert {f["item_id"]: f["edits"] for f in own} == {k: d for k, d in want.items() if d <= index.edits[k]}


def test_leaks_of_odd_rows(spark, corpus, nothing):
    _, docs = corpus
    items = spark.createDataFrame([(1, None), (2, ""), (3, "short")], "item_id long, text string")
    assert decontamination.with_leaks(docs, items).where("size(leaks) > 0").count() == 0
    assert decontamination.with_leaks(nothing, items).count() == 0


def test_languages_and_spans(spark, nothing):
    rows = [("the cat sat on the mat with the dog", "en"), ("der hund und die katze auf der matte", "de"), (None, "en"), ("x", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    labels = model.label(["the dog and the cat on the mat und der hund auf der matte und die katze", "", "12 3"])
    assert [s["lang"] for s in labels[0][2]] == ["en", "de"]
    assert [x[0] for x in labels[1:]] == ["und", "und"]
    assert language_id.identified(nothing, language_id.train(nothing)).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-30, 30, (300, 8))
    vectors[50:120] = vectors[0]  # many equal vectors
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, v array<long>")
    found = nearest.nearest(table, table.id % 20 == 0, 5, block=64, queries=4).collect()
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert nearest.nearest(table.limit(0), table.id == 0, 5).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>one\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None), (3, "http://b/", "é"), (4, "http://c/", "é"), (5, "x", "")]
    path = warc.table_path(warc.new_workspace(spark, "test_warc"), "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {int(r.metadata.fields["page-id"]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    firsts = {}
    for page, url, html in pages:
        data = (html or "").encode()
        first = firsts.setdefault(data, page)
        row = found[page]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and row.payload_bytes == len(data)
        assert row.type == ("response" if first == page else "revisit") and row.request is not None
        assert row.payload == ((html or "") if first == page else None)


def test_mix_reaches_its_targets(spark, nothing):
    rows = [(k, "w " * (k % 7 + 1), "abc"[k % 3] if k % 50 else None, "en") for k in range(3000)]
    found = mixing.with_takes(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(
        {"size": "sum", "source_size": "max", "target": "max"}).collect()
    assert all(r["sum(size)"] == r["max(source_size)"] for r in found)
    assert sum(r["max(target)"] for r in found) == pytest.approx(sum(r["sum(size)"] for r in found))
    taken = mixing.mixed(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(
        mixing.F.sum(mixing.word_count(mixing.F.col("text"))).alias("n")).collect()
    targets = {r.source: r["max(target)"] for r in found}
    assert all(abs(r.n / targets[r.source] - 1) < 0.05 for r in taken)
    assert mixing.mixed(nothing).count() == 0


def test_shards_are_even_and_edits_move_little(spark, nothing):
    rows = [(k, "x" * (k % 90), None, None) for k in range(4000)]
    records = sharding.with_slots(sharding.sized(spark.createDataFrame(rows, DOCS)), 512)
    loads = sharding.slot_loads(records, 512)
    first = sharding.edit_slot_map(loads, 8)
    second = sharding.edit_slot_map(loads, 9, first)
    a, b = ({r.virtual_slot: r for r in m.collect()} for m in (first, second))
    for slots, shards in ((a, 8), (b, 9)):
        sums = Counter()
        for r in slots.values():
            sums[r.shard] += r.bytes
        assert len(slots) == 512 and max(sums.values()) < 1.05 * sum(sums.values()) / shards
    assert {r.version for r in b.values()} == {2}
    assert sum(a[k].shard != b[k].shard for k in a) < 512 / 4
    assert sharding.sharded(nothing).count() == 0


def test_license_notices(spark, nothing):
    # Invented texts around real licence wording.
    texts = ["Taneri mo.\nReleased under the MIT License.\nSo lu.", "Licensed under the Apache License, Version 2.0", "no notice here at all", None, ""]
    found = licenses.notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "Apache-2.0")}
    assert licenses.notices(nothing).count() == 0


def test_token_counts_stay_right_when_caches_turn_over(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    ranks = token_counts.read_ranks(path)
    rng = random.Random(9)
    texts = [made_up_text(rng, 30) for _ in range(40)] + ["".join(rng.choices("漢字學校大小中國", k=500)) for _ in range(20)]
    whole = token_counts.Transducer(ranks)
    want = [token_counts.count_tokens(t, whole) for t in texts]
    monkeypatch.setattr(token_counts, "REMEMBERED", 200)
    monkeypatch.setattr(token_counts, "TRANSITIONS", 300)
    small = token_counts.Transducer(ranks)
    assert [token_counts.count_tokens(t, small) for t in texts] == want
    assert sum(map(len, small)) <= 300 and max(map(len, whole)) <= token_counts.LONGEST  # texts without spaces aren't kept


def test_counted_keeps_rows_and_replaces_its_columns(spark, nothing):
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    rows = spark.createDataFrame([(1, "a b", 7), (2, None, 7), (3, "", 7), (1, "a b", 7)], "doc_id long, text string, n_tokens int")
    found = sorted(tuple(r) for r in token_counts.counted(rows, ranks).select("doc_id", "n_bytes", "n_tokens").collect())
    assert found == [(1, 3, 2), (1, 3, 2), (2, 0, 0), (3, 0, 0)]
    assert token_counts.counted(nothing, ranks).count() == 0


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train(spark.createDataFrame([(1, "some english words", "s", "en")], DOCS))
    texts = ["❤️", "1️⃣ 2️⃣", "́", "été", "नमस्ते"]
    found = model.label(texts)
    assert [label for label, *_ in found[:3]] == ["und"] * 3
    assert found[3][0] == "en" and found[4][0] == "en"
