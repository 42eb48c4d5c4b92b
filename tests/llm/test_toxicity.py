import os

import numpy as np
import pytest

from caskflow.llm.jobs import score_toxicity
from caskflow.llm.labelled import labelled_sample
from caskflow.llm.toxicity import (
    HIDDEN, STRIDE, WINDOW, Network, Scorer, Trainer, drop_toxic, fit_toxicity, gates_of, toxicity_scores, window_rows,
)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = Network.new(rng)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    gates = rng.normal(size=(WINDOW, 2, 3 * HIDDEN, 3))
    slope, trace = rng.normal(size=3), {}
    network.read(gates, trace)
    found, by_gates = network.gradients(gates, trace, slope)

    def loss():
        return float(network.read(gates) @ slope)

    for values, gradient in [(gates, by_gates), *((network.weights[k], g) for k, g in found.items())]:
        for at in rng.integers(0, values.size, 5):
            at = np.unravel_index(at, values.shape)
            kept = values[at]
            values[at] = kept + 1e-2
            up = loss()
            values[at] = kept - 1e-2
            down = loss()
            values[at] = kept
            assert gradient[at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_windows_cover_every_word():
    for length in (0, 1, WINDOW - 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 1000):
        rows = window_rows(np.arange(1, length + 1))
        assert set(rows.ravel()) - {0} == set(range(1, length + 1))


def test_every_passage_lies_whole_in_a_window():
    rows = window_rows(np.arange(1, 201))
    assert set(rows[:, 0]) == set(range(1, 201 - WINDOW + 1))
    assert (rows == rows[:, :1] + np.arange(WINDOW)).all()


# The insults below are made up for the test.
def invented(rng, toxic):
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(rng.integers(10, 80))]
    if toxic:
        words[rng.integers(len(words))] = "zounder" + str(rng.choice(["", "ly", "s"]))
    return " ".join(words)


def test_finds_an_insult_anywhere_in_a_long_text():
    rng = np.random.default_rng(2)
    labels = np.arange(300) % 2
    network = Trainer([invented(rng, t).encode() for t in labels], labels).fit(0.5, rounds=4)
    clean = " ".join(invented(rng, False) for _ in range(40))
    late = clean + " zounderly " + clean
    scores = Scorer(network).scores([clean.encode(), late.encode(), b"", b" \n"])
    assert scores[0] < scores[1] > 0.5 and scores[2] == scores[3] == 0


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = {r.doc_id: r for r in score_toxicity(spark, folder).collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    marked = [(rows[r.doc_id], r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    tested = np.array([(r.predicted, toxic) for r, toxic in marked if r.held_out])
    assert tested[tested[:, 1] == 1, 0].mean() > 0.9
    assert tested[tested[:, 1] == 0, 0].mean() < 0.05


def test_classifiers_learn_from_whole_texts(spark, documents):
    texts = {i: f"{i} " + "word " * 10_000 + "end" for i in range(20)}
    labels = spark.createDataFrame([(i, 1, i % 2) for i in texts], "doc_id long, quality int, toxic int")
    found, _ = labelled_sample(documents(list(texts.items())), labels, "toxic", (20, 20))
    assert found and {t.decode() for t in found} <= set(texts.values())


def test_no_labels_null_texts_and_repeated_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a b"), (3, "a b")])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = toxicity_scores(spark, docs, fit_toxicity(docs, labels)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3] and max(r.toxicity for r in rows) < 0.3
    assert drop_toxic(spark, docs, labels).count() == 4
    assert drop_toxic(spark, docs.limit(0), labels).count() == 0
