"""Each operator against a brute-force version on small made-up rows, with nulls, empty texts, ties and repeated rows."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from requestflow.llm import (
    bpe, chain, maintext, mixture, nearest, pii, probminhash, quality, sharding, text_neardup, toxicity, vector_neardup,
)


@pytest.fixture
def folder(spark, tmp_path):
    return str(tmp_path / "work")


def made_up_words(draw, n):
    return [draw.choice("bdfglmnrst") + draw.choice("aeiou") + draw.choice("bdklmnrst") + draw.choice(["a", "en", "ing", ""]) for _ in range(n)]


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "Hello WORLD's 123!!", "a<|endoftext|>b", "é é İ ΑΣ\x1cx 😀中文", "ab" * 5000, "Hello WORLD's 123!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("token_ids", F.lit("clash"))
    encoded = bpe.encode_texts(docs, path)
    rows = {r.doc_id: r for r in bpe.decode_tokens(encoded.withColumn("ids", F.col("token_ids")), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_mixture_comes_near_its_targets(spark, folder):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randint(0, 40)) for i in range(800)]
    rows += [(1000 + i, "big", 10) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id int, source string, size long")
    mix = mixture.mix_sources(spark, sizes, folder).toPandas()
    assert len(mix) == len(rows) and mix.copies.between(0, 3).all()
    by = mix.assign(taken=mix.copies * mix["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by.taken - by.target) <= 40).all() and (by.target <= 3 * by.source_size).all()
    assert by.target.sum() == pytest.approx(min(mix["size"].sum(), 3 * by.source_size.sum()))


def test_mixture_of_an_empty_table(spark, folder):
    assert mixture.mix_sources(spark, spark.createDataFrame([], "doc_id int, source string, size long"), folder).count() == 0


def test_shards_match_the_mixture(spark, folder):
    rows = [(i, "a" if i % 3 else None, 7) for i in range(1001)]
    placed = sharding.interleave_shards(spark, spark.createDataFrame(rows, "doc_id int, source string, shard int"), 8, folder).toPandas()
    counts = placed.groupby("shard").size()
    assert len(placed) == 1001 and counts.max() - counts.min() <= 1
    for _, one in placed.groupby("shard"):
        assert sorted(one.slot) == list(range(len(one)))
        assert abs(one.source.isna().sum() - len(one) / 3) <= 2


def test_chain_marginals_equal_enumeration():
    draw = np.random.default_rng(3)
    score, pairs, first = draw.normal(size=9), draw.normal(size=(2, 2)), np.arange(9) % 5 == 0
    total, ones = 0.0, np.zeros(9)
    for states in itertools.product((0, 1), repeat=9):
        weight = np.exp(sum(score[i] * s + (0 if first[i] else pairs[states[i - 1], s]) for i, s in enumerate(states)))
        total, ones = total + weight, ones + weight * np.array(states)
    assert np.allclose(chain.marginals(score, first, pairs), ones / total)


def test_toxic_and_poor_documents_are_found_on_held_out_rows(spark):
    draw, rows = random.Random(4), []
    for i in range(500):
        words = made_up_words(draw, 60)
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            words[draw.randrange(60)] = words[draw.randrange(60)] = "zzgrumph"  # a made-up insult
        rows.append((i, " ".join(f"{w}##" if poor else w for w in words), "en", f"s{i % 3}", 300, int(toxic), int(not poor)))
    rows += [(900, None, None, None, None, None, None), (901, "", "en", "s", 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_chars int, toxic int, quality int")
    labels = docs.select("doc_id", "toxic", "quality").filter("doc_id % 4 <> 0")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).toPandas().set_index("doc_id")
    good = docs.select("doc_id", quality.train_quality(docs, labels).alias("p")).toPandas().set_index("doc_id").p
    unseen = [i for i in range(500) if i % 4 == 0]
    assert np.mean([(scores.score[i] >= 0.5) == (i % 5 == 0) for i in unseen]) >= 0.95
    assert np.mean([(good[i] >= 0.5) == (i % 7 != 0) for i in unseen]) >= 0.95
    assert len(scores) == 502 and scores.score[900] == 0 and good.notna().all()
    start, end = scores.spans[0][:2]
    assert rows[0][1][start:end] == "zzgrumph"


@pytest.mark.parametrize("known", [(1,), (0,), (1, 0), (1, 1, None), ()])
def test_toxicity_with_hardly_any_labels(spark, known):
    rows = [(i, f"word{i} and some other words", t) for i, t in enumerate(known)]
    labels = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    docs = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)] + [(9, "unseen words"), (10, "")], "doc_id int, text string")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(scores) == len(docs.collect()) and all(0 <= r.score <= 1 for r in scores)


def test_near_duplicate_texts(spark, folder):
    draw = random.Random(5)
    texts = [" ".join(made_up_words(draw, 200)) for _ in range(40)]
    for _ in range(60):  # edited copies of one text
        words = texts[0].split()
        words[draw.randrange(200)] = "changed"
        texts.append(" ".join(words))
    texts += [texts[1].upper(), None, "", "two words"]
    found = text_neardup.near_duplicate_texts(spark, spark.createDataFrame(list(enumerate(texts)), "id long, text string"), folder)
    classes = dict(found.collect())
    expected = {i: i for i in range(len(texts))} | {i: 0 for i in range(40, 100)} | {100: 1, 102: 101}
    assert classes == expected


def test_probability_jaccard():
    def packed(counts):
        return np.array(sorted(counts), np.uint32), np.array([counts[k] for k in sorted(counts)], np.uint32)

    draw = random.Random(6)
    many = [{draw.randrange(12): draw.randint(1, 3) for _ in range(8)} for _ in range(30)]
    for a in many[:10]:
        x = {k: 1 + np.log(v) for k, v in a.items()}
        exact = []
        for b in many:
            y = {k: 1 + np.log(v) for k, v in b.items()}
            exact.append(sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y.keys()))
            assert probminhash.probability_jaccard(packed(a), packed(b)) == pytest.approx(exact[-1])
        assert (probminhash.near_rows(packed(a), [packed(b) for b in many], 0.5) == (np.array(exact) >= 0.5 - 1e-9)).all()


def test_vectors_against_brute_force(spark, folder):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(400, 16))
    x[200:230] = x[0] + 0.05 * draw.normal(size=(30, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(400, dtype=bool)
    found = vector_neardup.near_duplicate_vectors(spark, table, folder).toPandas().set_index("id")
    assert len(found) == 404 and (found.n_links[:400].to_numpy() == near.sum(1)).all()
    assert found.component[229] == 0 and found.component[901] == 901 and found.n_links[902] == 0
    best = nearest.nearest_neighbours(spark, table, "id % 20 = 0", 10).toPandas()
    hits = 0
    for query, group in best.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert list(group.sort_values("rank")["rank"]) == list(range(1, 11))
        hits += len(set(np.argsort(-score)[:10]) & set(group.id))
    assert hits >= 0.9 * 200


def test_clustered_vectors_skip_cells_without_losing_a_link(spark, folder, monkeypatch):
    monkeypatch.setattr(vector_neardup, "BLOCK", 32)
    draw = np.random.default_rng(9)
    x = np.repeat(draw.normal(size=(24, 16)), 50, 0) + 0.25 * draw.normal(size=(1200, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist())] * 3, "id long, vector array<double>")
    found = vector_neardup.near_duplicate_vectors(spark, table, folder).toPandas()
    assert len(found) == 1203
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(1200, dtype=bool)
    links = found.drop_duplicates().set_index("id").sort_index()  # repeated rows count once
    assert len(links) == 1200 and (links.n_links.to_numpy() == near.sum(1)).all()
    reached = np.arange(1200)
    while ((lower := np.where(near, reached, 1200).min(1)) < reached).any():
        reached = np.minimum(reached, lower)
    assert (links.component.to_numpy() == reached).all()
    copies = vector_neardup.dealt_to_tiles(spark.read.parquet(f"{folder}/cells")).count()
    assert copies < 1200 * 12  # 38 each if all blocks met


def test_a_vector_of_another_length_affects_only_itself(spark, folder):
    draw = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(1 + 0.01 * draw.normal(size=(30, 8)))]
    rows += [(40, [1.0] * 9), (50, [2.0, 1.0]), (60, [2.0, 1.1])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    links = vector_neardup.near_duplicate_vectors(spark, table, folder).toPandas().set_index("id")
    assert (links.n_links[:30] == 29).all() and (links.component[:30] == 0).all()
    assert links.n_links[40] == 0 and links.component[40] == 40 and links.n_links[50] == 1 and links.component[60] == 50
    best = nearest.nearest_neighbours(spark, table, "id % 10 = 0", 5).toPandas()
    assert best.groupby("query_id").size().to_dict() == {0: 5, 10: 5, 20: 5, 50: 1, 60: 1}
    assert best.id[best.query_id < 30].max() < 30 and set(best.id[best.query_id >= 50]) == {50, 60}


def test_main_text():
    page = """<body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div id=content><h1>Title</h1>
      <p>One, two,  three<br>four &amp; five.<p>Short.</p><div class="comments"><p>A comment, long, with commas</p></div></div>
      <div class=ad>Buy, buy, buy</div><footer>Foot</footer>"""
    assert maintext.main_text(page) == "Title\nOne, two, three four & five.\nShort."
    assert maintext.main_text("") == "" and maintext.main_text("<![x]]><p>y") == "y"


PROSE = "The ships, large and small, lay at anchor for many days before the storm came."


@pytest.mark.parametrize(
    "inside, lines",
    [
        ("<h2>Sources</h2><ul><li><a href=a>First</a><li><a href=b>Second</a><li><a href=c>Third</a></ul>", ["Sources", "First", "Second", "Third"]),
        ("<div class=related-posts><ul><li><a href=a>First</a><li><a href=b>Second</a></ul></div>", []),
        ("<p class=related-work>Earlier work.</p><div class=market-share><p>Shares fell.</p></div>", ["Earlier work.", "Shares fell."]),
        ("<div class=share-buttons>Share this</div>", []),
        ("<p>Press <button>OK</button> now.</p>", ["Press now."]),
    ],
)
def test_parts_of_an_article(inside, lines):
    assert maintext.main_text(f"<article><p>{PROSE}</p>{inside}</article>").split("\n") == [PROSE, *lines]


def test_a_short_last_section_is_kept():
    page = f"<div><section><h2>A</h2><p>{PROSE * 9}</p></section><section><h2>B</h2><p>It ended well.</p></section></div>"
    assert maintext.main_text(page) == f"A\n{PROSE * 9}\nB\nIt ended well."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("wrapper", ['class="layout has-sidebar"', 'id="page" class="ad-free"', 'class="comments-open"'])
def test_wrappers_are_not_left_out_for_their_names(tag, wrapper):
    text = f"<{tag}><h1>Title</h1><p>One, two, three, and more of the text.</p></{tag}>"
    beside = "<div class=sidebar><p>Aside, b</p></div><div class=comments><p>A comment, long, with commas, and more, and more</p></div>"
    for page in (f"<div {wrapper}>{text}{beside}</div>", f"<div {wrapper}>{text}</div>{beside}", f"<main><div {wrapper}>{text}{beside}</div></main>"):
        assert maintext.main_text(page) == "Title\nOne, two, three, and more of the text."


def test_a_long_advert_does_not_replace_a_short_article():
    assert maintext.main_text("<div class=ad>Buy, buy, buy, and buy more</div><article><p>Short.</p></article>") == "Short."


def test_personal_data_positions_and_redaction(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    text = "é\x01 jo@mail.example.org, 10.0.0.1 300.1.1.1, 4111 1111 1111 1111 +49 30 1234567 😀 4111 1111 1111 1112"
    docs = spark.createDataFrame([(text,), (None,), ("",), ("no data",)], "text string")

    def never(span):
        return F.lit(False)

    rows = docs.select(pii.personal_spans(F.col("text"), never).alias("s"), pii.redacted(F.col("text"), never).alias("r")).collect()
    patterns = [r"jo@\S+(?=,)", r"10\.0\.0\.1", "4111 1111 1111 1111", r"\+49 30 1234567"]
    assert [(s.kind, s.start, s.end) for s in rows[0].s] == [(k, *re.search(p, text).span()) for k, p in enumerate(patterns)]
    assert "[EMAIL], [IP] 300.1.1.1, [CARD] [PHONE] 😀 4111" in rows[0].r
    assert [r.r for r in rows[1:]] == [None, "", "no data"] and not rows[1].s


def test_trees_find_what_the_strict_patterns_miss(spark, folder):
    # Made-up addresses and numbers.
    draw = random.Random(9)
    texts = [f"write to {w}.{i}@mail{i % 7}.example.org or call +1 ({200 + i}) 555-{1000 + 7 * i} from 10.0.{i}.1" for i, w in enumerate(made_up_words(draw, 200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = pii.train_spans(spark, docs, folder)
    hits = ["(555) 123-4567", "555-123-4567", "555.123.4567", "anna12 [at] mail [dot] org"]
    others = ["2024-01-12", "1 234 567 890", "4111 1111 1111 1112", "1990-1995", "300.1.1.1", "ab12345678cd"]
    rows = spark.createDataFrame([(f"see {t} now",) for t in hits + others], "text string")
    rows = rows.select("text", pii.personal_spans(F.col("text"), wanted).alias("s"), pii.redacted(F.col("text"), wanted).alias("r")).collect()
    assert [[r.text[s.start : s.end] for s in r.s] for r in rows] == [[t] for t in hits] + [[] for _ in others]
    assert [r.r for r in rows] == ["see [PHONE] now"] * 3 + ["see [EMAIL] now"] + [f"see {t} now" for t in others]


def test_every_match_of_every_document_teaches_the_trees(spark):
    # Made-up addresses, many of them in one text, and a made-up number between them.
    text = " ".join(f"ab{i % 7}@mail.example.org" for i in range(300)) + " 😀 +1 212 555 0100, 10.0.0.1"
    docs = spark.createDataFrame([(i, text) for i in range(3)] + [(None, text), (9, None)], "doc_id long, text string")
    counts = {(r.kind, r.label): r.n for r in pii.counted_examples(docs).groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
    right, wrong = (sum(kind == 0 and good == label for kind, good, _ in pii.FORMS) for label in (True, False))
    assert (counts[0, 1.0], counts[0, 0.0]) == (4 * 300 * (1 + right), 4 * 300 * wrong)
    assert counts[3, 1.0] == 4 * (1 + sum(kind == 3 and good for kind, good, _ in pii.FORMS))


def test_a_spaced_address_is_proposed_in_a_short_text(spark):
    docs = spark.createDataFrame([("bob @ mycorp.com",)], "text string")  # a made-up address
    row = docs.select(pii.personal_spans(F.col("text"), lambda s: F.lit(True)).alias("s"), pii.redacted(F.col("text"), lambda s: F.lit(True)).alias("r")).first()
    assert [(s.kind, s.start, s.end) for s in row.s] == [(0, 0, 16)] and row.r == "[EMAIL]"
