import re
from collections import Counter

from pyspark.sql import functions as F

from caskflow.llm.jobs import apply_quality_rules
from caskflow.llm.quality_rules import allowed_cutoffs, judge_quality, text_measures


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_of_every_document(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    rows = apply_quality_rules(spark, corpus).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_cutoffs_need_proof(spark, documents):
    # Invented texts: good ones have no symbols, but for one in a hundred.
    good = [(i, "word " * 30 + ("# " * 9 if i % 100 == 0 else "")) for i in range(6000)]
    docs = documents(good).withColumn("lang", F.when(F.col("doc_id") < 5900, "en").otherwise("fr"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = {r.stratum: r for r in allowed_cutoffs(text_measures(docs), labels, limit=0.06, risk=0.05).collect()}
    assert found["en"].symbols_cutoff == 0.01 and found["en"].repeated_words_cutoff is None
    assert "fr" not in found
    strict = allowed_cutoffs(text_measures(docs), labels, limit=0.03, risk=0.05).collect()
    assert strict[0].symbols_cutoff == 0.07


def test_null_texts_repeated_rows_and_no_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a b c " * 40), (3, "a b c " * 40)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = judge_quality(spark, docs.withColumn("stratum", F.lit("x")), labels).collect()
    assert len(rows) == 4 and all(r.base_failed and not r.kept for r in rows)
    assert judge_quality(spark, docs.limit(0), labels).collect() == []
