import re

from caskflow.llm.jobs import filter_urls
from caskflow.llm.url_filter import RULES, RuleIndex, index_bytes, judge_urls


def by_hand(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [
        (len(h + p), h + p, verdict)
        for verdict, h, p in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_page(spark, corpus):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{corpus}/pages.parquet").select("page_id", "url").collect()}
    rows = {r.page_id: tuple(r)[1:] for r in filter_urls(spark, corpus).collect()}
    assert rows == {i: by_hand(u) for i, u in pages.items()}


def test_odd_urls(spark):
    urls = [None, "", "example.net/en/", "http://", "http://NET/", "http://net", "http://a.net?x=/en/", "x://EXAMPLE.net/en/1#/de/",
            "http://notexample.net/en/", "http://a.org/fr/\nx", "http://a.org/fr", "http://b.example.com/de/?q", "a://b://c.net/", "http://É.NET/é"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string")
    got = judge_urls(spark, pages).collect()
    assert len(got) == 2 * len(urls)
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: by_hand(u) for i, u in enumerate(urls)}
    assert judge_urls(spark, pages.limit(0)).collect() == []


def test_equal_digests_are_told_apart_by_text(tmp_path):
    file = tmp_path / "rules"
    file.write_bytes(index_bytes([("allow", "a.org", "/"), ("block", "b.org", "/x/")]))
    index = RuleIndex(str(file))
    assert index.find([b"a.org/", b"b.org/x/", b"b.org/"]) == ["allow", "block", None]
    index.digests = index.digests.copy()
    index.digests[:] = index.digests[0]  # as if both rules had one digest
    assert sorted(filter(None, index.find([b"a.org/", b"b.org/x/"]))) in (["allow"], ["block"])
    file.write_bytes(index_bytes([]))
    assert RuleIndex(str(file)).find([b"a.org/"]) == [None]
