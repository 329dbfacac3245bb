"""Periodic runs of words against a brute-force search, on made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from requestflow.llm import jobs
from requestflow.llm.word_runs import find_word_runs, periodic_runs, without_repeats


def all_runs(words, repeats, shortest):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            run = words[i : i + length]
            if j > i and length >= max(shortest, repeats * q):
                if not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(1)
    for _ in range(3000):
        words = []
        for _ in range(draw.randint(0, 5)):
            passage = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(1, 7))]
            words += (passage * draw.randint(1, 8))[: draw.randint(1, 40)]
        repeats, shortest = draw.choice([4, 5]), draw.choice([1, 4, 6])
        assert periodic_runs(words, repeats, shortest) == all_runs(words, repeats, shortest)


def test_three_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(["a"] * 9, repeats=3)


def test_very_long_repetitive_texts():
    assert periodic_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    blocks = periodic_runs((["a"] * 50 + ["b"]) * 1000)
    assert (0, 51_000, 51) in blocks and len(blocks) == 1001


def test_collapsing_keeps_the_first_period():
    words = "x a b a b a b a b a y".split()
    runs = periodic_runs(words)
    assert runs == [(1, 9, 2)] and without_repeats(words, runs) == ["x", "a", "b", "y"]


def test_rows_keep_their_keys_and_odd_texts_have_defined_results(spark):
    texts = [None, "", " \t\n", "no\xa0no no\xa0no no\xa0no no\xa0no no\xa0no no\xa0no", "é é é é é é é", "one two", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("runs", F.lit("clash"))
    rows = {r.doc_id: r for r in find_word_runs(docs.union(docs.limit(1))).collect()}
    assert [rows[i].collapsed for i in range(7)] == ["", "", "", "no\xa0no", "é", "one two", "one two"]
    assert [len(rows[i].runs) for i in range(7)] == [0, 0, 0, 1, 1, 0, 0]
    assert find_word_runs(docs).count() == 7 and find_word_runs(docs.limit(0)).count() == 0


def test_summary_takes_the_run_with_most_periods(spark):
    text = "a b a b a b a b c c c c c c d d d d d d e"
    row = jobs.repeated_words(spark.createDataFrame([(5, text), (6, "x")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 8, 6, 1, 6000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)
