import numpy as np
import pytest

from caskflow.llm import near_dedup
from caskflow.llm.jobs import find_near_copies
from caskflow.llm.near_dedup import REGISTERS, band_keys, components, drop_near_copies, near_copies, signatures


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def links_by_hand(texts):
    """All pairs of texts that are similar enough, in plain Python."""
    sets = {i: shingles(t) for i, t in texts.items()}
    by_shingle = {}
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in by_shingle[x] if j < i}:
            if len(s & sets[j]) >= 0.8 * len(s | sets[j]):
                yield i, j


def classes_by_hand(texts):
    """The links of all pairs, joined into classes."""
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in links_by_hand(texts):
        a, b = sorted((find(i), find(j)))
        root[b] = a
    return {i: find(i) for i in texts}


def test_classes_of_the_tables(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    expected = classes_by_hand(texts)
    got = {r.doc_id: r.class_id for r in find_near_copies(spark, corpus).collect()}
    assert got.keys() == expected.keys()
    assert sum(got[i] != expected[i] for i in texts) <= 0.005 * len(texts)
    assert [(i, j) for i, j in links_by_hand(texts) if got[i] != got[j]] == []


def test_agreement_estimates_probability_jaccard():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 150).astype(np.uint64)
    weight = rng.uniform(0.5, 3, 150)
    one, two = np.arange(0, 120), np.arange(30, 150)
    agree = []
    for k in range(40):
        shift = np.uint64(k * 7919)
        found = signatures(np.repeat([0, 1], 120), np.r_[pool[one], pool[two]] + shift, np.r_[weight[one], weight[two]], 2)
        agree.append((found[0] == found[1]).mean())
    # With equal weights in both texts this is the weighted Jaccard similarity.
    assert np.mean(agree) == pytest.approx(weight[30:120].sum() / weight.sum(), abs=4 * (0.25 / 40 / REGISTERS) ** 0.5)


def test_pairs_that_are_just_similar_enough_share_a_band():
    rng = np.random.default_rng(7)
    pairs, missed = 500, 0
    for _ in range(10):
        common, own = rng.integers(0, 2**63, (pairs, 1, 160)), rng.integers(0, 2**63, (pairs, 2, 20))
        sets = np.concatenate([np.repeat(common, 2, axis=1), own], axis=2).astype(np.uint64)
        found = signatures(np.repeat(np.arange(2 * pairs), 180), sets.ravel(), np.ones(sets.size), 2 * pairs)
        keys = band_keys(found).reshape(pairs, 2, -1)
        missed += np.count_nonzero(~(keys[:, 0] == keys[:, 1]).any(axis=1))
    assert missed == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = {r.id: r.root for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 130)}


def test_copies_chains_nulls_and_no_rows(spark, documents):
    # Invented texts: each of 30 differs from the one before in one more word.
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(30):
        words[i * 6] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(90, rows[5][1].replace(" ", "\n")), (91, None), (92, ""), (93, "three words only"), (None, rows[0][1]), (94, "x"), (94, "x")]
    docs = documents(rows)
    got = {(r.doc_id, r.class_id) for r in near_copies(spark, docs).collect()}
    assert got == {(i, 0) for i in [*range(30), 90]} | {(91, 91), (92, 91), (93, 93), (94, 94), (None, None)}
    assert near_copies(spark, docs, broadcast_rows=0).count() == len(rows)
    assert near_copies(spark, docs.limit(0)).collect() == []
    left = drop_near_copies(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [0, 91, 93, 94]


def test_texts_that_quote_one_passage_are_told_apart(spark, documents):
    # Invented texts: 120 quote the same passage around words of their own; every tenth has a near copy.
    rng = np.random.default_rng(5)
    passage = " ".join(f"p{k}" for k in range(160))
    texts = {}
    for i in range(120):
        own = [f"w{k}" for k in rng.integers(0, 10**9, 30)]
        texts[i] = f"{passage} {' '.join(own)}"
        if i % 10 == 0:
            texts[1000 + i] = f"{passage} {' '.join(own[:-2])} other end"
    got = {r.doc_id: r.class_id for r in near_copies(spark, documents(list(texts.items()))).collect()}
    assert got == classes_by_hand(texts)


def test_texts_that_repeat_the_same_lines_more_often_are_linked(spark, documents):
    # Invented texts: of each pair, one says half of the shared words 200 times.
    rng = np.random.default_rng(6)
    texts = {}
    for i in range(30):
        line, rest, own, other = (" ".join(f"w{k}" for k in rng.integers(0, 10**9, n)) for n in (150, 150, 20, 20))
        texts[2 * i] = f"{line} {rest} {own}"
        texts[2 * i + 1] = f"{' '.join([line] * 200)} {rest} {other}"
    got = {r.doc_id: r.class_id for r in near_copies(spark, documents(list(texts.items()))).collect()}
    assert got == classes_by_hand(texts) == {i: i - i % 2 for i in texts}


def crowd(size, changes):
    """Invented texts that all change some words of the same 100."""
    rng = np.random.default_rng(8)
    texts = {}
    for i in range(size):
        words = [f"w{k}" for k in range(100)]
        for at in rng.choice(100, rng.choice(changes), replace=False):
            words[at] = f"n{rng.integers(0, 10**9)}"
        texts[i] = " ".join(words)
    return texts


def test_comparisons_grow_with_the_texts_of_a_crowd_and_not_with_their_square(spark, documents, monkeypatch):
    compared = []
    whole = near_dedup._similar

    def counted(pairs, sets, similarity):
        compared[-1] += pairs.count()
        return whole(pairs, sets, similarity)

    monkeypatch.setattr(near_dedup, "_similar", counted)
    for size in (300, 1200):
        compared.append(0)
        near_copies(spark, documents(list(crowd(size, [2]).items()))).count()
    assert compared[1] < 5 * compared[0]


def test_links_within_a_crowd_are_found(spark, documents):
    texts = crowd(400, [1, 2, 3, 4])
    got = {r.doc_id: r.class_id for r in near_copies(spark, documents(list(texts.items()))).collect()}
    found = [got[i] == got[j] for i, j in links_by_hand(texts)]
    assert len(found) > 1000 and np.mean(found) > 0.98


def test_no_link_within_a_crowd_is_missed(spark, documents):
    texts = crowd(300, [1, 2, 3])
    got = {r.doc_id: r.class_id for r in near_copies(spark, documents(list(texts.items()))).collect()}
    assert got == classes_by_hand(texts)
