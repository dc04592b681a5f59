"""Spelling variants against brute force on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from martlet.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if one_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, n, len(near[word]), form[word], words.get(form[word]), root(word)) for word, n in words.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    counts = Counter({"abcdef": 700, "abcdeg": 130, "abcdegg": 25, "abcdeggé": 5, "abcde": 900, "aaaaaa": 30,
                      "aaaaaaa": 6, "b" * 3000: 40, "b" * 2999: 8, "b" * 2999 + "c": 5, "Éablier": 60, "éablier": 12,
                      "𝒳bcdef": 9, "seldom": 4})
    for _ in range(400):
        counts["".join(rng.choice("abé") for _ in range(rng.randint(5, 8)))] += rng.choice([1, 5, 40, 300])
    rows = [*((word, n, "x") for word, n in counts.items()), (None, 9, "x")]
    frame = spark.createDataFrame(rows, "word string, times int, n string").repartition(3)
    occurrences = frame.withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
    assert {tuple(row) for row in spelling.spelling_variants(occurrences).collect()} == expected(counts)
    assert spelling.spelling_variants(frame.where("times < 0")).count() == 0


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Don't ÉTÉ x2y"), (1, None), (None, "×"), (2, ""), (2, "z" * 100_000)]
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(row) for row in found.where("doc_id is not null").collect()) == [
        (1, "don"), (1, "t"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (2, "z" * 100_000)]
    assert found.where("doc_id is null").first().word == "×"
