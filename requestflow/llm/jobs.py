"""Entry points: each applies one operator to its whole table in a folder of tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm import (
    bpe, centroids, maintext, mixture, nearest, pii, quality, sharding, text_neardup, toxicity, url_filter, vector_neardup, word_runs,
)
from requestflow.tables import new_work_dir, read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokenizer = tokenizer_path()
    encoded = bpe.encode_texts(read_table(spark, tables_folder, "documents"), tokenizer)
    digests = encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = bpe.decode_tokens(digests, tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, tables_folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = read_table(spark, tables_folder, "documents")
    sizes = docs.select("doc_id", "source", mixture.count_words(F.col("text")).alias("size"))
    mix = mixture.mix_sources(spark, sizes, new_work_dir(spark, "mixture"))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def interleaved_shards(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Every document's place in eight shards that each match the mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    placed = sharding.interleave_shards(spark, rows, 8, new_work_dir(spark, "shards"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id; its labels are used for tests only."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Probability that a document is of good quality, and whether it is kept."""
    docs = read_table(spark, tables_folder, "documents")
    labels = read_table(spark, tables_folder, "labels").filter(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.train_quality(docs, labels).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def toxicity_scores(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Probability that a document is toxic, with its offending spans."""
    docs = read_table(spark, tables_folder, "documents")
    labels = read_table(spark, tables_folder, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "spans")


def page_texts(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_folder, "pages").select("page_id", "url", "html")
    return maintext.extract_main_text(pages)


def _vectors(spark: SparkSession, tables_folder: str) -> DataFrame:
    return read_table(spark, tables_folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_vectors(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    found = nearest.nearest_neighbours(spark, _vectors(spark, tables_folder), "id % 20 = 0", 20)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more; the smallest id of each group is kept."""
    found = vector_neardup.near_duplicate_vectors(
        spark, _vectors(spark, tables_folder), new_work_dir(spark, "vectors"), 0.9
    )
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The class of near-duplicates of every document; the smallest id of each class is kept."""
    docs = read_table(spark, tables_folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = text_neardup.near_duplicate_texts(spark, docs, new_work_dir(spark, "texts"), 0.8)
    return found.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))


def personal_data(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those that fit the strict rules."""
    docs = read_table(spark, tables_folder, "documents")
    wanted = pii.train_spans(spark, docs, new_work_dir(spark, "personal"))
    found = docs.select("doc_id", pii.personal_spans(F.col("text"), wanted).alias("found"))
    names = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    fitting = F.filter("found", lambda s: s["fits"])

    def count(kind: int) -> Column:
        return F.size(F.filter(fitting, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(fitting), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: how many, the one with the most periods, and digests of all.

    ``collapsed_sha256`` is the digest of the text with each run cut down to its
    first period. Ties of the greatest run go to the earliest, then to the shortest period.
    """
    found = word_runs.find_word_runs(docs)
    better = F.expr(
        "aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, r) -> "
        "if(best is null or r.length * best.period > best.length * r.period, r, best))"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", better).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def clustered_vectors(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with its squared distance and the sums of these."""
    found = centroids.cluster_vectors(spark, _vectors(spark, tables_folder), new_work_dir(spark, "clusters"))
    return found.withColumnRenamed("id", "vec_id")


def judged_pages(spark: SparkSession, tables_folder: str, labelled: DataFrame, rules: Sequence[url_filter.Rule]) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, by rules or by a model trained from ``labelled`` URLs."""
    pages = read_table(spark, tables_folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, rules, url_filter.train_url_model(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
