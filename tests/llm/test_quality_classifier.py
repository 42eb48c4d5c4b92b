import numpy as np

from caskflow.llm.jobs import score_quality
from caskflow.llm.quality_classifier import dual_coordinate_descent, fit_quality, indicators, quality_scores


def test_held_out_documents(spark, sf001):
    rows = {r.doc_id: r for r in score_quality(spark, sf001).collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    marked = [(rows[r.doc_id], r.quality) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    assert np.mean([r.predicted == quality for r, quality in marked if r.held_out]) > 0.9


def test_descent_reaches_the_optimum():
    rng = np.random.default_rng(5)
    texts = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(60)]
    texts = [t if len(t) else np.array([0]) for t in texts]
    labels = np.array([int(3 in t) for t in texts])
    scale = np.ones(12)

    def loss(weights, offset):
        sign = 2 * labels - 1
        margin = [s * (weights[t].sum() / len(t) ** 0.5 + offset) for s, t in zip(sign, texts, strict=True)]
        cost = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        return 0.5 * (weights @ weights + offset**2) + (cost * np.maximum(0, 1 - np.array(margin))).sum()

    weights, offset = dual_coordinate_descent(texts, labels, scale, cost=1.0, passes=2000)
    best = loss(weights, offset)
    for _ in range(300):
        assert loss(weights + rng.normal(0, 0.05, 12), offset + rng.normal(0, 0.05)) > best - 1e-3


def test_long_texts_are_read_to_the_end():
    text = b"a " * 1_500_000
    assert set(indicators(text + b"%%%")) > set(indicators(text))


def test_null_texts_repeated_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a"), (3, "a")])
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    rows = quality_scores(spark, docs, fit_quality(docs, labels)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3] and all(0 <= r.quality <= 1 for r in rows)
    assert quality_scores(spark, docs.limit(0), fit_quality(docs, labels)).collect() == []
