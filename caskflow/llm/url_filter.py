"""URL rules looked up in a sorted array of digests.

The rules lie in one file: their sorted 64-bit digests, where each rule's text starts, and
the texts. Tasks memory-map the file, so the workers of a machine share one copy. The host
suffixes and path prefixes of all URLs of a batch are looked up in one vectorised binary
search, and a hit counts only if the stored text is the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import new_run_dir

ALLOW, BLOCK = "allow", "block"
# (verdict, host, path): a rule covers its host, all subdomains, and paths that start alike.
RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z) and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def index_bytes(rules: list[tuple[str, str, str]]) -> bytes:
    """The rule file: number of rules, sorted digests, text starts, then the texts, each
    behind one letter for its verdict. Of rules with the same text the last holds."""
    verdicts = {f"{host}{path}".encode(): verdict for verdict, host, path in rules}
    order = sorted(verdicts, key=lambda text: (xxhash.xxh64_intdigest(text), text))
    texts = [verdicts[text][:1].encode() + text for text in order]
    digests = np.array([xxhash.xxh64_intdigest(text) for text in order], "<u8")
    starts = np.cumsum([0, *map(len, texts)]).astype("<u8")
    return np.array([len(order)], "<u8").tobytes() + digests.tobytes() + starts.tobytes() + b"".join(texts)


class RuleIndex:
    """A memory-mapped rule file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count = int(data[:8].view("<u8")[0])
        self.digests = data[8 : 8 + 8 * count].view("<u8")
        self.starts = data[8 + 8 * count : 16 + 16 * count].view("<u8")
        self.texts = data[16 + 16 * count :]

    def find(self, texts: list[bytes]) -> list[str | None]:
        """The verdict of the rule with each text; None where there is none."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.digests, digests)
        found: list[str | None] = [None] * len(texts)
        hits = np.flatnonzero(first < len(self.digests))
        hits = hits[self.digests[first[hits]] == digests[hits]]
        for i in hits.tolist():
            at = int(first[i])
            while at < len(self.digests) and self.digests[at] == digests[i]:
                stored = self.texts[int(self.starts[at]) : int(self.starts[at + 1])].tobytes()
                if stored[1:] == texts[i]:
                    found[i] = ALLOW if stored[:1] == b"a" else BLOCK
                    break
                at += 1
        return found


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Texts of all rules that could cover a URL, longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    texts = {h + path[:n] for h in hosts for n in lengths if n <= len(path)}
    return sorted(texts, key=lambda text: (-len(text), text))


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, otherwise: str = ALLOW
) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    The longest rule that covers a URL decides; without one, ``rule`` is null and the verdict
    is ``otherwise``. A URL that is null or has no ``://`` has no host and fits no rule. Paths
    of rules start with ``/``. Rows may repeat; other columns, the pages' text too, are not
    read. The rules pass through the driver; their file goes to every machine once.
    """
    path = f"{new_run_dir(spark, 'url_rules')}.digests"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(index_bytes(rules)))
    stream.close()
    spark.sparkContext.addFile(path)
    name = path.rpartition("/")[2]
    lengths = sorted({len(path) for _, _, path in rules})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            tried = [candidates(host, path, lengths) for host, path in parts]
            found = iter(index.find([text.encode() for texts in tried for text in texts]))
            chosen = []
            for texts in tried:
                hits = [(text, verdict) for text, verdict in zip(texts, [next(found) for _ in texts], strict=True) if verdict]
                chosen.append(hits[0] if hits else (None, otherwise))
            columns = [*zip(*parts, strict=True), *zip(*chosen, strict=True)] if parts else [[]] * 4
            arrays = [batch.column(0), *(pa.array(c, pa.string()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "host", "path", "rule", "verdict"])

    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
