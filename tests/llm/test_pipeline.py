"""Stages of the corpus pipeline on small made-up rows with null and repeated ids."""

import random
from collections import Counter

import corpus_pipeline


def test_null_and_repeated_ids_pass_near_duplicates_and_mixture(spark):
    draw = random.Random(10)
    texts = [" ".join(draw.choice("abcdefgh") * 3 + str(draw.randrange(1000)) for _ in range(30)) for _ in range(30)]
    ids = [None] * 10 + [7] * 10 + list(range(100, 110))
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    rows += [(7, texts[25], "en", "s", 1), (None, texts[26], "en", "s", 1), (100, texts[0], "en", "s", 1), (7, texts[10], "en", "s", 1)]
    docs = spark.createDataFrame(
        [(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long, row_id long"
    )
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    expected = [(i, t) for i, t in zip(ids, texts)]
    expected[25], expected[0] = (7, texts[25]), (100, texts[0])
    assert found == Counter(expected)
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns[:-1]
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == found  # one source: every row once
