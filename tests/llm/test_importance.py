import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from caskflow.llm.feature_hash import BLOCK, crc32_of_spans
from caskflow.llm.importance import BUCKETS, resample_by_importance


def test_checksums_of_overlapping_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 20_000).astype(np.uint8)
    lengths = np.r_[np.arange(1, 3 * BLOCK), 10_000, 20_000]
    starts = np.array([rng.integers(0, len(data) - n + 1) for n in lengths])
    wanted = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert crc32_of_spans(data, starts, lengths).tolist() == wanted


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def expected(docs, target, percent):
    corpus = Counter(b for _, t in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    whole, aim = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * aim))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((words >= 20, score, doc_id, len(found), weight))
    rows.sort(key=lambda r: (not r[0], -r[1], r[2] is None, r[2]))
    drawn = percent * sum(r[0] for r in rows) // 100
    return Counter((d, n, w, s, i + 1 if i < drawn else None) for i, (_, s, d, n, w) in enumerate(rows))


def test_draws_what_a_plain_version_draws(spark, documents):
    rng = np.random.default_rng(5)
    words = ["Alpha", "beta", "gamma-ray", "Ünit", "日本語", "x1", "&", "ZÉRO", "end."]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 90)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " \n"), (None, "alpha " * 30), (7, docs[7][1]), (7, docs[7][1]), (63, "y" * 70_000 + " beta " * 30)]
    target = ["beta gamma ray", None, "x1 beta"]
    made = documents(docs).withColumnRenamed("source", "weight").repartition(3)
    found = resample_by_importance(spark, made, documents(list(enumerate(target))), percent=40)
    assert Counter(map(tuple, found.collect())) == expected(docs, target, 40)


def test_empty_tables(spark, documents):
    docs = documents([(1, "one two " * 20)])
    assert resample_by_importance(spark, docs.limit(0), docs).count() == 0
    assert resample_by_importance(spark, docs, docs.limit(0), percent=100).first()["rank"] == 1
