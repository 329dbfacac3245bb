"""The corpus pipeline: from raw documents to training tokens in five stages.

Each stage takes all documents that the one before it kept and returns a
DataFrame, which ``run`` writes as Parquet and reads again. All but the last
return the columns of the documents. Ids of documents may be null or repeated,
so the first stage numbers the rows it keeps; the column ``row_id`` tells them
apart until the mixture, which repeats rows and drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm import bpe, mixture, pii, quality, text_neardup
from requestflow.llm.jobs import tokenizer_path
from requestflow.tables import materialize, new_work_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects, and numbers the others."""
    good = docs.filter(quality.train_quality(docs, read_table(spark, sf_dir, "labels")) >= 0.5)
    return good.withColumn("row_id", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: the smallest id, null last, and of equal ones the first row."""
    folder = new_work_dir(spark, "pipeline-texts")
    classes = text_neardup.near_duplicate_texts(spark, docs.select(F.col("row_id").alias("id"), "text"), f"{folder}/steps")
    rows = materialize(spark, classes.join(docs.select("row_id", "doc_id"), F.col("id") == F.col("row_id")), f"{folder}/rows")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    kept = rows.groupBy("class_id").agg(F.min(order)["row_id"].alias("_kept")).select("_kept")
    others = rows.join(kept, F.col("row_id") == F.col("_kept"), "left_anti").select(F.col("row_id").alias("_other"))
    return docs.join(others, F.col("row_id") == F.col("_other"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in brackets in place of personal data; ``n_chars`` follows the new text."""
    wanted = pii.train_spans(spark, docs, new_work_dir(spark, "pipeline-personal"))
    clean = docs.withColumn("text", pii.redacted(F.col("text"), wanted))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes every document as often as the mix of sources asks for."""
    sizes = docs.select("row_id", "doc_id", "source", mixture.count_words(F.col("text")).alias("size"))
    mix = mixture.mix_sources(spark, sizes, new_work_dir(spark, "pipeline-mixture"), keep=("row_id",))
    return mixture.repeat_by_copies(docs, mix, "row_id").drop("row_id")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, one row for each copy in the mix."""
    encoded = bpe.encode_texts(docs, tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
