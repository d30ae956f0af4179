"""Runs against a search that tries every period, and the report against hashes made by hand."""

import hashlib
import random

import pytest

from cellarstar.llm import periodic_runs


def every_run(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + q >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up(rng):
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
    block = [rng.choice("abx") for _ in range(rng.randint(1, 6))]
    return words[:rng.randint(0, 40)] + block * rng.randint(0, 8) + words[:4]


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_those_of_every_period(seed):
    rng = random.Random(seed)
    for _ in range(400):
        batch = [made_up(rng) for _ in range(rng.randint(1, 6))]
        assert periodic_runs.find_runs(batch) == [every_run(words) for words in batch]


def test_long_texts_of_one_word_and_of_repeated_lines():
    line = "no two words of this line are equal".split()
    varied = [w for i in range(4000) for w in line + [f"number{i}"]]
    assert periodic_runs.find_runs([["ha"] * 60_000, varied]) == [[(0, 60_000, 1)], []]


def test_report_over_odd_rows(spark):
    rows = [(1, "a b\tc\na b c a b c  a b c", "x"), (1, "a b\tc\na b c a b c  a b c", "x"), (2, None, "x"), (3, " \n ", None),
            (None, "one two", "x"), (4, "no break " * 7, "x"), (5, "z z z z z z y y y y y y", "x")]
    # Columns with the names of the operator's own results.
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").selectExpr("*", "runs AS collapsed", "1 AS n_words")
    got = sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    nothing = (0, None, None, None, None, digest(""))
    assert got == sorted([
        *[(1, 1, 0, 12, 3, 4000, digest("0,12,3\n"), digest("a b c"))] * 2,
        (2, *nothing, digest("")), (3, *nothing, digest("")), (None, *nothing, digest("one two")),
        (4, 1, 0, 7, 1, 7000, digest("0,7,1\n"), digest("no break")),
        (5, 2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("z y"))], key=str)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
