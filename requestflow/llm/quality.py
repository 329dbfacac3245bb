"""Quality classifier by co-training on two views of a document.

One classifier sees the text alone, the other its metadata alone (language,
source, length). Both start from the labelled rows. In every round, each
scores a pool of unlabelled documents, and those that it is sure of become
training rows of the other, with the label it gave. In the end both are
calibrated and combined on labelled rows that neither was trained on.

The classifiers are fitted on a bounded sample (``LABELLED`` and ``POOL``
rows); the result is a column expression that scores every document in place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestflow.llm.logistic import Logistic, fit_logistic, sigmoid

#: Labelled rows and unlabelled rows that the classifiers are fitted on, at most.
LABELLED, POOL = 12_000, 12_000
ROUNDS, SURE, GIVEN = 4, 0.97, 400
SOURCE_BUCKETS = 16


def text_features(text: Column) -> list[Column]:
    """Measures of the whole text, each per word and between 0 and about 1; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    lines = F.split(text, "\n")

    def per_word(pattern: str) -> Column:
        return F.least(F.regexp_count(text, F.lit(pattern)) / words, F.lit(1.0))

    return [
        F.least(F.length(text) / words / 20, F.lit(2.0)),
        per_word(r"[^\p{L}\p{N}\s]{2,}(?!\S)"),  # words that end in several marks
        per_word(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)"),  # marks that stand alone
        per_word(r"\p{Lu}{2,}"),
        per_word(r"(?<!\S)(\S++)\s++\1(?!\S)"),  # words said twice running
        per_word(r"\p{N}+"),
        per_word(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
    ]


def metadata_features(lang: Column, source: Column, chars: Column) -> list[Column]:
    """Length, and indicators of language and source by hash bucket; null is a value of its own."""
    size = F.log1p(F.greatest(F.coalesce(chars, F.lit(0)), F.lit(0))) / 10
    at = F.pmod(F.xxhash64(source), F.lit(SOURCE_BUCKETS))
    spoken = F.pmod(F.xxhash64(lang), F.lit(8))
    return [size, size * size, *((at == i).cast("double") for i in range(SOURCE_BUCKETS)), *((spoken == i).cast("double") for i in range(8))]


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray]) -> list[Logistic]:
    """One classifier for each view; ``views`` and ``pool`` hold each view's features of the same rows."""
    rows = [[(x, y)] for x in views]
    free = np.ones(len(pool[0]), bool)
    for _ in range(ROUNDS):
        models = [fit_logistic(np.concatenate([x for x, _ in r]), np.concatenate([v for _, v in r])) for r in rows]
        for i, model in enumerate(models):
            p = sigmoid(model.logit(pool[i]))
            for label, sure in ((1.0, p), (0.0, 1 - p)):
                chosen = np.flatnonzero(free & (sure >= SURE))
                chosen = chosen[np.argsort(-sure[chosen], kind="stable")][:GIVEN]
                free[chosen] = False
                rows[1 - i].append((pool[1 - i][chosen], np.full(len(chosen), label)))
    return models


def train_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Probability of the label 1 as a column over ``docs``, from ``labels`` (``doc_id``, ``quality``).

    Uses the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
    Rows without a label and documents repeated under one id do no harm. With
    no labelled rows at all the column is 0.5 everywhere, and with one label
    only it leans to that label for every document.
    """
    order = F.xxhash64("doc_id", F.lit(5))
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    pool = docs.select("doc_id").filter("doc_id is not null").orderBy(order, "doc_id").limit(POOL)
    chosen = known.orderBy(order, "doc_id").limit(LABELLED).unionByName(pool.withColumn("label", F.lit(None).cast("double")))
    # of bounded size: LABELLED and POOL rows of an id and a label
    chosen = F.broadcast(chosen.groupBy(F.col("doc_id").alias("_id")).agg(F.max("label").alias("_label")))
    views = _views()
    sample = docs.join(chosen, F.col("doc_id") == F.col("_id")).select(
        "_id", "_label", *[F.array(*v).alias(f"_view{i}") for i, v in enumerate(views)]
    ).toArrow().sort_by("_id")
    label = sample["_label"].to_numpy().astype(float)
    x = [np.array(sample[f"_view{i}"].to_pylist(), float).reshape(len(label), len(v)) for i, v in enumerate(views)]
    with_label = np.flatnonzero(~np.isnan(label))
    if not len(with_label):
        return F.lit(0.5)
    kept_back = with_label[::4]  # for calibration and the final weights
    taught = np.setdiff1d(with_label, kept_back)
    unlabelled = np.isnan(label)
    models = co_train([v[taught] for v in x], label[taught], [v[unlabelled] for v in x])
    both = np.column_stack([np.clip(m.logit(v[kept_back]), -30, 30) for m, v in zip(models, x)])
    joint = fit_logistic(both, label[kept_back])
    logits = [F.greatest(F.least(m.logit_column(v), F.lit(30.0)), F.lit(-30.0)) for m, v in zip(models, views)]
    return 1 / (1 + F.exp(-joint.logit_column(logits)))


def _views() -> list[list[Column]]:
    return [text_features(F.col("text")), metadata_features(F.col("lang"), F.col("source"), F.col("n_chars"))]
