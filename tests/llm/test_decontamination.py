"""Long benchmark items with many edits."""

import random
import tracemalloc

import numpy as np
import pytest

from envmart.llm import decontamination


@pytest.mark.parametrize("size, phrases, length", [(2000, 3, 33), (3000, 4, 37), (2000, 1, 100)])
def test_long_items_with_deleted_phrases_are_found(size, phrases, length):
    rng = random.Random(size)
    item = "".join(rng.choices("abcdefghijklmnop ", k=size))  # made-up text
    text = item
    for k in range(phrases, 0, -1):
        at = k * size // (phrases + 1)
        text = text[:at] + text[at + length :]
    index = decontamination.ItemIndex([7], [item])
    data = [("." * offset + text + " end").encode() for offset in range(16)]
    found = index.leaks(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert [[f["item_id"] for f in own] for own in found] == [[7]] * 16
    assert all(own[0]["edits"] <= phrases * length for own in found)


def found_in(items, texts):
    index = decontamination.ItemIndex(list(range(len(items))), items)
    data = [t.encode() for t in texts]
    found = index.leaks(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    return [{f["item_id"]: data[k][f["start"] : f["end"]] for f in own} for k, own in enumerate(found)]


def test_short_items_are_whole_lines_or_texts():
    items = ["What is 6 x 7?", "two\nlines", "a made-up item that is long enough to be searched for"]
    texts = ["so\n  what is\t6 X 7? \r\nno", "He asked what is 6 x 7? in vain", " Two\nlines\n", "", items[2]]
    assert found_in(items, texts) == [{0: b"what is\t6 X 7?"}, {}, {1: b"Two\nlines"}, {}, {2: items[2].encode()}]


def test_repeated_characters_need_little_memory():
    items = [f"def made_up_{k}():" + " " * 200 + f"return {k} * {k + 1} - {k}" for k in range(5)]
    tracemalloc.start()
    found = found_in(items, [" " * 40_000 + items[3] + "-" * 40_000, "- " * 20_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 3 in found[0] and not found[1] and peak < 300 << 20


def test_long_texts_are_searched_in_overlapping_stretches(monkeypatch):
    rng = random.Random(3)
    items = ["".join(rng.choices("abcdefgh ", k=rng.randint(40, 300))) for _ in range(30)]  # made-up text
    text = " . ".join(items * 3)
    whole = found_in(items, [text, text[5:]])
    monkeypatch.setattr(decontamination, "MATCHES", 50)
    assert found_in(items, [text, text[5:]]) == whole and len(whole[0]) == 30


def test_many_passes_and_items_without_letters(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 60)
    monkeypatch.setattr(decontamination, "PASSES_AT_ONCE", 2)
    items = [(k, f"made-up item number {k} that asks for the sum of {k} and {k + 1}") for k in range(6)]
    benchmark = spark.createDataFrame([*items, (6, "-----"), (7, " "), (8, None)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"-----\n{text}\n \n", "mine") for k, text in items] + [(9, None, None)], "doc_id long, text string, leaks string")
    found = decontamination.with_leaks(docs, benchmark).collect()
    assert {(r.doc_id, *(leak.item_id for leak in r.leaks)) for r in found} == {*((k, k) for k in range(6)), (9,)}
