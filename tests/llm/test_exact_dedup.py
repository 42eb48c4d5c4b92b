import hashlib
import re

from caskflow.llm.exact_dedup import drop_exact_copies, exact_copies
from caskflow.llm.near_dedup import drop_near_copies
from caskflow.llm.jobs import find_exact_copies


def by_hand(rows):
    """Groups by the whole normalised text, in plain Python."""
    groups = {}
    for doc_id, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    return {
        doc_id: (min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(norm.encode()).hexdigest())
        for norm, g in groups.items()
        for _, doc_id in g
    }


def as_dict(result):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in result.collect()}


def test_every_document_of_the_tables(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    assert as_dict(find_exact_copies(spark, corpus)) == by_hand(rows)


def test_texts_that_part_late(spark, documents):
    # Invented texts: equal for thousands of bytes, with one difference at the end.
    long = "ab cd" * 60_000
    rows = [
        (1, long + "x"), (2, long + "y"), (3, long.replace(" ", "\n") + "x"), (4, None), (5, ""), (6, " \t"),
        (7, "a" * 64), (8, "a" * 64), (9, "a" * 65), (10, "a" * 64 + "b"), (11, "é\xa0"), (12, "é \xa0"), (13, "e\xa0"),
    ]
    got = as_dict(exact_copies(spark, documents(rows)))
    assert got == by_hand(rows)
    assert as_dict(exact_copies(spark, documents(rows), broadcast_rows=0)) == got


def test_no_rows_repeated_rows_and_rows_without_id(spark, documents):
    assert exact_copies(spark, documents([])).collect() == []
    got = exact_copies(spark, documents([(1, "a"), (1, "a"), (None, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (1, 2, True), (1, 2, True), (2, 1, True)]


def test_drops_all_but_the_kept(spark, documents):
    docs = documents([(1, "a b"), (2, "a  b"), (3, "c")]).withColumn("group", docs_col())
    left = drop_exact_copies(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]


def docs_col():
    from pyspark.sql import functions as F

    return F.lit("a column named like an inner one")


def test_different_texts_under_one_id_stay_apart(spark, documents):
    docs = documents([(1, "one text"), (1, "another text"), (2, "onetext"), (3, "another  text"), (4, "x" * 90), (4, "x" * 89 + "y"), (5, "x" * 90)])
    groups = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in exact_copies(spark, docs).collect()}
    assert len(groups) == 7
    assert sorted(groups.values()) == [(1, 2), (1, 2), (3, 2), (3, 2), (4, 1), (4, 2), (4, 2)]
    twice, stay = docs.unionByName(docs), ["anothertext", "onetext", "x" * 90, "x" * 89 + "y"]
    assert sorted(r.text.replace(" ", "") for r in drop_exact_copies(spark, twice).collect()) == stay
    # Words count here, so "one text" and "onetext" both stay.
    assert sorted(r.text.replace(" ", "") for r in drop_near_copies(spark, twice).collect()) == sorted([*stay, "onetext"])
