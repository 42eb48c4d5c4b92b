"""Near copies by ProbMinHash signatures, banding and verification.

A text is a set of five-word shingles. Each shingle sends arrivals to random registers at a
rate equal to its weight; a register keeps the shingle that arrives first, and a text stops
once no further arrival could come first anywhere. Two texts agree in a register with a
probability equal to their probability Jaccard similarity. All shingles of a text weigh the
same, however often it repeats them, so that this is the Jaccard similarity of the sets, by
which texts are linked. Texts that agree in a whole band of registers share a bucket. Each is
compared with one text of the bucket by their full sets of shingles; the links that hold join
documents into classes. Where a bucket still holds several classes, all their texts are compared
by short sketches, and by their full sets wherever the sketches don't rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.documents import drop_documents, drop_repeats
from caskflow.llm.words import GrowingArray, WordRows, free_held_table, short_batches, text_or_empty
from caskflow.session import materialize

SHINGLE = 5
BANDS, BAND_ROWS = 40, 6  # of a million pairs with a similarity of 0.8, about 5 share no band
REGISTERS = BANDS * BAND_ROWS
SKETCH_BITS = 1024
SKETCH = [f"sketch_{k}" for k in range(SKETCH_BITS // 64)]
PART_ROWS = 4000  # of a bucket whose sketches one task compares with the whole bucket
BATCH_WORDS = 200_000


def mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each 64-bit number (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of the five-word shingles of a text; a shorter text is one shingle."""

    def __init__(self) -> None:
        self._start_over()

    def _start_over(self) -> None:
        free_held_table()
        self.words, self.hashes = WordRows(), GrowingArray(np.uint64)

    def shingles(self, words: list[bytes]) -> np.ndarray:
        if self.words.full():
            self._start_over()
        rows = self.words.rows(words)
        if self.words.fresh:
            fresh = self.words.fresh
            self.hashes.extend(np.fromiter(map(xxhash.xxh3_64_intdigest, fresh), np.uint64, len(fresh)))
            fresh.clear()
        hashes = self.hashes.rows[rows]
        size = min(SHINGLE, len(hashes))
        found = np.zeros(max(0, len(hashes) - size + 1) if size else 0, np.uint64)
        for k in range(size):
            found = mix(found + hashes[k : k + len(found)])
        return found


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that arrives first in each register, for each text: (texts, REGISTERS).

    ``owner`` is the text of each distinct shingle; every text has at least one."""
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    time = np.zeros(len(shingle))
    turn = 0
    while len(shingle):
        turn += 1
        draw = mix(shingle + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        register = owner * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        early = np.flatnonzero(time < first[register])
        early = early[np.argsort(-time[early], kind="stable")]  # of several, the earliest is written last
        first[register[early]] = time[early]
        winner[register[early]] = shingle[early]
        waiting = time < first.reshape(texts, REGISTERS).max(axis=1)[owner]
        if not waiting.all():
            owner, shingle, weight, time = owner[waiting], shingle[waiting], weight[waiting], time[waiting]
    return winner.reshape(texts, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One number for the registers of each band: (texts, BANDS)."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(3) + bands[:, :, k])
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    names = ["doc_id", "text_key", "content", "shingles", "bands"]

    def signed(ids: list, text_keys: list[int], contents: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        owner, shingle = [], []
        sizes = [0] * len(sets)
        filled = [i for i, s in enumerate(sets) if len(s)]
        for k, i in enumerate(filled):
            distinct = np.unique(sets[i])
            sizes[i] = len(distinct)
            owner.append(np.full(len(distinct), k))
            shingle.append(distinct)
        bands: list = [None] * len(sets)
        if filled:
            shingles = np.concatenate(shingle)
            found = signatures(np.concatenate(owner), shingles, np.ones(len(shingles)), len(filled))
            for i, keys in zip(filled, band_keys(found), strict=True):
                bands[i] = keys
        key = pa.array(np.array(text_keys, np.uint64).view(np.int64))
        types = [pa.binary(), pa.int64(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), key, *map(pa.array, [contents, sizes, bands], types)], names)

    for batch in batches:
        ids, keys, contents, sets, held = [], [], [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = text.as_py().split()
            ids.append(doc_id)
            keys.append(xxhash.xxh64_intdigest(b"".join(words), seed=42))  # equals documents.text_key
            contents.append(xxhash.xxh3_128_digest(b" ".join(words)))
            sets.append(shingler.shingles(words))
            held += len(words)
            if held > BATCH_WORDS:
                yield signed(ids, keys, contents, sets)
                ids, keys, contents, sets, held = [], [], [], [], 0
        if ids:
            yield signed(ids, keys, contents, sets)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles, in 32 bits: within two texts these hardly ever collide."""
    shingler = Shingler()
    for batch in short_batches(batches):
        sets = [np.unique(shingler.shingles(t.as_py().split()).astype(np.uint32)).view(np.int32) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], ["id", "shingles"])


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, root) of every id in ``links`` (a, b): root is the smallest id it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour instead. Neighbourhoods are only ever
    reduced to their minimum, never gathered."""

    def swapped(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")).withColumn("low", F.least("of", "low"))

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(spark, edges, "component_edges")
    before = None
    while True:
        both = swapped(edges)
        large = both.join(smallest(both), F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(spark, large.where("a <> b").distinct(), "component_large")
        low = large.join(smallest(large), F.col("a") == F.col("of"))
        small = low.select("a", F.col("low").alias("b")).union(low.select("b", "low")).where("a <> b").distinct()
        edges = materialize(spark, small, "component_small")
        # Both sums settle only when every edge does.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    )


def _mixed_buckets(spark: SparkSession, buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several classes, with their class and the rows of the
    bucket."""
    placed = buckets.join(roots, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", "shingles", F.coalesce("root", "doc_id").alias("root")
    )
    placed = materialize(spark, placed, "near_placed")
    mixed = (
        placed.groupBy(F.col("bucket").alias("in_bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("root").alias("least"), F.max("root").alias("most"))
        .where("least < most")
    )
    kept = placed.join(mixed, F.col("bucket") == F.col("in_bucket")).select("bucket", "doc_id", "shingles", "root", "rows")
    return materialize(spark, kept, "near_mixed")


def _with_unique(spark: SparkSession, rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``rows`` with ``unique``, the number of shingles that no other document in ``rows``
    has. Documents that have too many of them to be linked to any other are left out."""
    docs = rows.select(F.col("doc_id").alias("wanted")).distinct()
    held = sets.join(docs, F.col("id") == F.col("wanted")).select("id", F.explode("shingles").alias("shingle"))
    single = held.groupBy("shingle").agg(F.min("id").alias("only"), F.count(F.lit(1)).alias("holders")).where("holders = 1")
    unique = materialize(spark, single.groupBy("only").agg(F.count(F.lit(1)).alias("found")), "near_unique")
    return (
        rows.join(unique, F.col("doc_id") == F.col("only"), "left")
        .withColumn("unique", F.coalesce("found", F.lit(0)))
        .where(F.col("unique") <= (1.01 - similarity) * F.col("shingles") + 1)
        .drop("only", "found")
    )


def _pairs(some: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a > b) of a row of ``some`` and one of ``rows`` that share a bucket, are of
    different classes and can be similar enough: by the sizes of their sets, and because a
    shingle that only one of two texts has counts against them."""
    columns = ("bucket", "doc_id", "root", "shingles", "unique")
    some = some.select(*[F.col(c).alias(f"some_{c}") for c in columns])
    # Shingles are counted in 64 bits and compared in 32; 0.01 allows for those that collide.
    fits = F.least("shingles", "some_shingles") >= (similarity - 0.01) * F.greatest("shingles", "some_shingles")
    most_own = (1.01 - similarity) / (1 + similarity) * (F.col("shingles") + F.col("some_shingles")) + 1
    few_own = F.col("unique") + F.col("some_unique") <= most_own
    return (
        rows.join(some, (F.col("bucket") == F.col("some_bucket")) & (F.col("root") != F.col("some_root")) & fits & few_own)
        .select(F.greatest("doc_id", "some_doc_id").alias("a"), F.least("doc_id", "some_doc_id").alias("b"))
        .distinct()
    )


def _first_pairs(rows: DataFrame, similarity: float, order: list[Column]) -> DataFrame:
    """Each row with the first of its bucket, by ``order``: no more pairs than rows."""
    whole = F.struct("doc_id", "root", "shingles", "unique")
    first = rows.groupBy("bucket").agg(F.min_by(whole, F.struct(*order)).alias("first")).select("bucket", "first.*")
    return _pairs(first, rows, similarity)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each set, and for each of ``SKETCH_BITS`` bins whether it holds an odd number
    of the set's shingles. Two sets differ in at least as many shingles as bins."""
    names = ["sketched", "size", *SKETCH]
    for batch in short_batches(batches):
        sets = [np.asarray(s.values) for s in batch.column(1)]
        bits = [np.bincount(s & (SKETCH_BITS - 1), minlength=SKETCH_BITS).astype(np.uint8) & 1 for s in sets]
        columns = np.packbits(np.array(bits, np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64).T
        sizes = pa.array(map(len, sets), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, *[pa.array(np.ascontiguousarray(c)) for c in columns]], names)


def _close_pairs(rows: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a > b) of different classes that share a bucket and whose sketches leave
    open that they are similar enough. Large buckets are dealt over several tasks."""
    rows = rows.join(sketches, F.col("doc_id") == F.col("sketched")).withColumn("parts", F.ceil(F.col("rows") / PART_ROWS).cast("int"))
    columns = ("bucket", "doc_id", "root", "size", *SKETCH)
    dealt = rows.select(*columns, F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"))
    other = rows.select(*[F.col(c).alias(f"other_{c}") for c in columns], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH), F.lit(0))
    close = differ <= (1 - similarity) / (1 + similarity) * (F.col("size") + F.col("other_size")) + 1e-6
    here = (F.col("bucket") == F.col("other_bucket")) & (F.col("part") == F.col("other_part"))
    pairs = dealt.join(other, here & (F.col("doc_id") > F.col("other_doc_id")) & (F.col("root") != F.col("other_root")) & close)
    return pairs.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles have that Jaccard similarity or more."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    linked = common >= similarity * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(left, "a").join(right, "b").where(linked).select("a", "b")


def near_copies(
    spark: SparkSession, docs: DataFrame, similarity: float = 0.8, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Class of each document: doc_id, class_id (the smallest doc_id of the class), copies.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles
    is ``similarity`` or more; classes are what the links connect. ``copies`` counts the
    documents with the same words; ``text_key`` tells apart texts that share a doc_id. Texts without words are copies of each other; a row
    without a doc_id is a class of its own. Rows that repeat doc_id and text share a class.

    First, each text is compared with one text of every bucket, which joins large classes. In
    buckets that still hold several classes, a text leaves if too many of its shingles are in no
    other text for any link, and each one left is compared with the text that has the fewest
    shingles of its own. Then the sketches of all texts in these buckets are compared with those
    of other classes, so that no link within a bucket is missed. The comparisons of full sets
    grow with the number of texts; those of sketches, a few machine words each, grow with the
    square of the largest bucket that holds several classes. Up to ``broadcast_rows``
    candidate ids are broadcast to fetch their texts; beyond it a shuffled join fetches them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(docs["text"]).cast("binary").alias("text"))
    signed = materialize(
        spark, texts.mapInArrow(_sign, "doc_id long, text_key long, content binary, shingles long, bands array<long>"), "near_signatures"
    )
    named = signed.where(F.col("doc_id").isNotNull())
    same = named.groupBy(F.col("content").alias("of_content")).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    same = materialize(spark, same, "near_contents")
    members = named.join(same, F.col("content") == F.col("of_content")).select(
        "doc_id", "text_key", "first", "copies", "shingles", "bands"
    )
    members = materialize(spark, members, "near_members")
    representatives = members.where((F.col("doc_id") == F.col("first")) & F.col("bands").isNotNull())
    rows = representatives.select("doc_id", "shingles", F.explode("bands").alias("bucket")).distinct()
    shared = rows.groupBy(F.col("bucket").alias("in_bucket")).count().where(F.col("count") > 1).drop("count")
    shared = materialize(spark, shared, "near_shared")
    buckets = materialize(spark, rows.join(shared, F.col("bucket") == F.col("in_bucket")).drop("in_bucket"), "near_buckets")

    candidates = materialize(spark, buckets.select(F.col("doc_id").alias("wanted")).distinct(), "near_candidates")
    wanted = F.broadcast(candidates) if candidates.count() <= broadcast_rows else candidates
    sets = texts.join(wanted, F.col("doc_id") == F.col("wanted")).select("doc_id", "text")
    sets = materialize(spark, sets.mapInArrow(_shingle_sets, "id long, shingles array<int>"), "near_shingles")

    def joined(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        """``roots`` after the classes of similar pairs are joined."""
        more = materialize(spark, _similar(pairs, sets, similarity), "near_links")
        if more.isEmpty():
            return roots
        known = roots.select(F.col("id").alias("a"), F.col("root").alias("b"))
        return materialize(spark, components(spark, known.unionByName(more)), "near_roots")

    every = buckets.select("*", F.col("doc_id").alias("root"), F.lit(0).alias("unique"))
    pairs = _first_pairs(every, similarity, [F.xxhash64("doc_id"), F.col("doc_id")])
    links = materialize(spark, _similar(pairs, sets, similarity), "near_links")
    roots = materialize(spark, components(spark, links), "near_roots")
    mixed = _mixed_buckets(spark, buckets, roots)
    if not mixed.isEmpty():
        rows = materialize(spark, _with_unique(spark, mixed, sets, similarity), "near_rest")
        central = [F.col("unique"), F.xxhash64("doc_id", "bucket"), F.col("doc_id")]
        roots = joined(roots, _first_pairs(rows, similarity, central))
        rest = _mixed_buckets(spark, rows.select("bucket", "doc_id", "shingles"), roots)
        sketches = sets.join(rest.select(F.col("doc_id").alias("wanted")).distinct(), F.col("id") == F.col("wanted"), "left_semi")
        sketches = sketches.mapInArrow(_sketches, "sketched long, size long, " + ", ".join(f"{c} long" for c in SKETCH))
        roots = joined(roots, _close_pairs(rest, materialize(spark, sketches, "near_sketches"), similarity))
    classes = members.join(roots, F.col("first") == F.col("id"), "left").select(
        "doc_id", F.coalesce("root", "first").alias("class_id"), "copies", "text_key"
    )
    unnamed = signed.where(F.col("doc_id").isNull()).select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("copies"), "text_key"
    )
    return classes.unionByName(unnamed)


def drop_near_copies(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id. Rows
    without a doc_id all stay."""
    left = drop_documents(spark, docs, near_copies(spark, docs, similarity).where("doc_id <> class_id"))
    return drop_repeats(spark, left)
