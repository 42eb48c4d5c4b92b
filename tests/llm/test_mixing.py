import re
from collections import defaultdict

import pyarrow as pa
import pytest

from caskflow.llm.jobs import mix_to_target_weights
from caskflow.llm.mixing import _cut, mix_sources, mixed_documents, target_sizes, taken_words


def test_targets_share_what_capped_sources_leave():
    target = target_sizes({"a": 10, "b": 100, None: 100}, (5.0, 2.0, 1.0), 1.5, 2.0)
    assert target["a"] == 20
    assert target["b"] == pytest.approx(295 * 2 / 3) and target[None] == pytest.approx(295 / 3)
    assert target_sizes({}, (1.0,), 1.5, 2.0) == {}
    assert target_sizes({"a": 0}, (1.0,), 1.5, 2.0) == {"a": 0}


def test_every_source_comes_near_its_target(spark, corpus):
    rows = mix_to_target_weights(spark, corpus).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert 0 <= r.taken <= 2 * r.size
        source = texts[r.doc_id].source
        taken[source] += r.taken
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.03, abs=300)
    assert sorted(rows) == sorted(mix_to_target_weights(spark, corpus).collect())


def test_mixture_as_documents_holds_the_same_words(spark, documents):
    # Invented texts with distinct words, so that each word tells where it came from.
    texts = {i: " \n".join(f"w{i}_{k}" for k in range(40 * i)) for i in range(12)}
    docs = documents([(i, t, "ab"[i % 2]) for i, t in texts.items()] + [(99, None, None)])
    options = {"block_words": 16, "shards": 4}
    taken = {r.doc_id: r.taken for r in taken_words(*mix_sources(spark, docs, **options)).collect()}
    mixed = mixed_documents(spark, docs, **options)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert r.text.strip() in texts[r.doc_id] and r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
    assert {i: n for i, n in taken.items() if n} == dict(words)


def test_empty_table(spark, documents):
    mixture, docs = mix_sources(spark, documents([]))
    assert mixture.collect() == [] and docs.collect() == []
    assert mixed_documents(spark, documents([(1, "")])).collect() == []


def test_extra_columns_and_repeated_rows(spark, documents):
    # Invented texts; two different ones share an id, and one row comes three times.
    rows = [(1, " ".join(f"a{k}" for k in range(600)), "a")] * 3 + [(1, " ".join(f"b{k}" for k in range(300)), "a"), (2, "c d", "b")]
    docs = documents(rows).selectExpr("*", "1 as words", "'x' as from_word", "array(2) as runs", "doc_id as row")
    options = {"block_words": 16, "shards": 4}
    taken = taken_words(*mix_sources(spark, docs, **options)).collect()
    assert len(taken) == 5 and all(r.taken <= 2 * r.size for r in taken)
    mixed = mixed_documents(spark, docs, **options)
    assert mixed.schema == docs.schema
    found = mixed.collect()
    assert sum(len(r.text.split()) for r in found) == sum(r.taken for r in taken)
    assert {(r.words, r.from_word, *r.runs) for r in found} == {(1, "x", 2)}


def test_a_long_text_is_cut_once(spark, documents):
    text = " ".join(f"w{k}" for k in range(400_000))
    mixed = mixed_documents(spark, documents([(1, text, "a"), (2, "x " * 200_000, "b")]))
    words = [r.text.split() for r in mixed.where("doc_id = 1").collect()]
    assert all(w == [f"w{k}" for k in range(int(w[0][1:]), int(w[0][1:]) + len(w))] for w in words)


def test_cutting_does_not_copy_a_text_for_each_run():
    text = " ".join(f"w{k}" for k in range(200_000))
    firsts = list(range(0, 200_000, 1000))
    columns = {"firsts": [firsts], "counts": [[10] * len(firsts)], "column_0": [1], "column_1": [text]}
    batch = pa.RecordBatch.from_pydict(columns)
    usual = pa.default_memory_pool()
    counted = pa.system_memory_pool()  # otherwise unused, so its peak is that of the cut
    pa.set_memory_pool(counted)
    try:
        cut = pa.Table.from_batches(_cut(1)([batch]))
    finally:
        pa.set_memory_pool(usual)
    assert cut.column_names == ["column_0", "column_1"]
    assert [t.split() for t in cut["column_1"].to_pylist()] == [[f"w{k}" for k in range(n, n + 10)] for n in firsts]
    assert counted.max_memory() < 2 * len(text)


def test_executors_need_no_python_workers_to_place_fragments(spark, documents):
    mixture, docs = mix_sources(spark, documents([(1, "a b c", "a"), (2, "d e", "b")]))
    for found in (mixture, docs):
        assert "ExistingRDD" not in found._jdf.queryExecution().toString()
