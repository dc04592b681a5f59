"""Suffix arrays and passage removal against brute force on texts made up for the tests."""

from __future__ import annotations

import random
import sys
from collections import Counter

import numpy as np

from martlet.llm.passages import remove_repeated_passages
from martlet.llm.suffix_arrays import common_prefixes, suffix_array


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for _ in range(300):
        letters, size = rng.choice([1, 2, 3, 26]), rng.randint(0, 60)
        text = bytes(rng.randint(97, 96 + letters) if rng.random() < 0.9 else 255 for _ in range(size))
        data = np.frombuffer(text, np.uint8)
        expected = sorted(range(size), key=lambda i: text[i:])
        order = suffix_array(data, 256)
        assert order.tolist() == expected == suffix_array(data.astype(np.int32), 257).tolist()
        if not size:
            continue
        before, common = common_prefixes(data, order, 255)
        for one, two in zip(expected, expected[1:]):
            length = 0
            while max(one, two) + length < size and text[one + length] == text[two + length] != 255:
                length += 1
            assert (before[two], common[two]) == (one, length)


def test_suffixes_are_sorted_together_and_not_one_by_one():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    text = " ".join(rng.choice(words) for _ in range(3000)).encode()
    steps = 0

    def count(frame, event, arg):
        nonlocal steps
        steps += 1
        return count

    before = sys.gettrace()
    sys.settrace(count)
    try:
        order = suffix_array(np.frombuffer(text, np.uint8), 256)
    finally:
        sys.settrace(before)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert steps < 1000


def without_repeats(texts, length):
    """(kept bytes, removed bytes, spans) of each text, all strings of the length counted."""
    data = [(text or "").encode() for text in texts]
    times = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    results = []
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        results.append((bytes(byte for byte, out in zip(text, gone) if not out), sum(gone), spans))
    return results


def made_up_texts():
    rng = random.Random(4)
    write = lambda size: "".join(rng.choice("abcdeé ,") for _ in range(size))
    notice = write(90)
    texts = [write(rng.randint(0, 300)) for _ in range(60)]
    # One passage in many surroundings, copies, runs of one letter, and texts around the length.
    texts += [write(rng.randint(0, 60)) + notice + write(rng.randint(0, 60)) for _ in range(60)]
    texts += [texts[3] + texts[4], texts[5], "a" * 500, "ab" * 40, "b" + "a" * 45, write(40), None, None, "", "\x00"]
    return texts


def test_removal_equals_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i % 7 else 7, text, "own", 1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string, kept long").repartition(3)
    expected = Counter((row[0], "own", *result) for row, result in zip(rows, without_repeats(texts, 40)))
    # A small shard size deals the frequent passage over several shards.
    for shard_bytes in (1 << 20, 2000):
        found = remove_repeated_passages(frame, 40, shard_bytes)
        assert found.columns == ["doc_id", "row", "kept", "n_removed", "n_spans"]
        assert Counter((r.doc_id, r.row, bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()) == expected
    assert remove_repeated_passages(frame.where("doc_id < 0")).count() == 0


def test_a_long_text_and_its_copy(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(1_500_000))
    rows = [("x" + text,), (text[:700_000] + "|" + text[700_000:],), ("no repeat",)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "text string")).collect()
    assert sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in found) == [
        (b"no repeat", 0, 0), (b"x", 1_500_000, 1), (b"|", 1_500_000, 2)]
