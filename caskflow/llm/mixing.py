"""A training mixture that follows target weights per source.

Each source's words form one stream that is cut into blocks of equal length. The mixture
is a list of slots, one block each: every output shard draws how many of its slots each
source fills from a multinomial distribution over the words the sources still owe, the
slots of a source run through pseudorandom permutations of its block numbers (one
permutation per pass over the source), and the blocks are joined to the slots by number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.llm.documents import drop_repeats, text_key
from caskflow.llm.words import WORD, word_count
from caskflow.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARD_SLOTS = 1 << 20  # more slots than this make more shards
BATCH_BYTES = 4 << 20  # of cut texts that a task hands on together
STEPS = pa.list_(pa.struct([("step", pa.int64()), ("shift", pa.int64())]))
DRAWS = pa.schema(
    [("shard", pa.int32()), ("source", pa.string()), ("blocks", pa.int64()), ("first", pa.int64()), ("slots", pa.int64()), ("steps", STEPS)]
)
TARGETS = pa.schema([("of_source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64())])


def target_sizes(
    sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float
) -> dict[str | None, float]:
    """Words each source gives to a mixture of ``share`` times all words.

    Sources in code-point order (null last) take ``weights`` in turn. A source stops at
    ``most`` times its own size; what is left over is shared again by weight among the
    others until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), list(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        over = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not over:
            target |= {s: unit * weight[s] for s in open_sources}
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources = [s for s in open_sources if s not in over]
    return target


def draw_shards(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots per (shard, source): each shard draws from a multinomial whose weights are the
    slots still owed, so that every source's slots add up to its quota."""
    rng = np.random.default_rng(seed)
    owed = np.array(quotas, np.int64)
    counts = np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        wanted = int(owed.sum()) // (shards - shard)
        while wanted > 0:
            drawn = np.minimum(rng.multinomial(wanted, owed / owed.sum()), owed)
            counts[shard] += drawn
            owed -= drawn
            wanted -= int(drawn.sum())
    return counts


def _multiplier(blocks: int, rng: np.random.Generator) -> int:
    """A random step that visits each of ``blocks`` numbers once before it repeats."""
    step = int(rng.integers(1, max(2, blocks)))
    while math.gcd(step, blocks) != 1:
        step = step % blocks + 1
    return step


def source_fragments(spark: SparkSession, docs: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, source, size) of each document with its row number, and its
    fragments: row, doc_id, text_key, source, block, from_word (within the document) and words.

    A source's stream runs through its documents in a pseudorandom order. Positions come
    from running sums within buckets of about the square root of the document count, and a
    running sum over the buckets, so no task holds a whole source."""
    sizes = materialize(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            text_key(docs["text"]).alias("text_key"),
            "source",
            word_count(docs["text"]).alias("size"),
        ),
        "mix_sizes",
    )
    buckets = max(1, math.isqrt(sizes.count()))
    order = F.xxhash64("doc_id")
    placed = sizes.where(F.col("size") > 0).withColumn("bucket", F.pmod(order, F.lit(buckets)))
    offsets = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("total"))
        .withColumn(
            "offset",
            F.sum("total").over(Window.partitionBy("source").orderBy("bucket")) - F.col("total"),
        )
        .select(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"), "offset")
    )
    within = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "row").rowsBetween(
        Window.unboundedPreceding, 0
    )
    first = F.col("offset") + F.col("upto") - F.col("size")
    spans = (
        placed.withColumn("upto", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket")))
        .select("row", "doc_id", "text_key", "source", "size", first.alias("first"))
    )
    last = F.col("first") + F.col("size")
    block_start = F.col("block") * block_words
    fragments = (
        spans.withColumn("block", F.explode(F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")))
        .withColumn("from_word", F.greatest(F.lit(0), block_start - F.col("first")))
        .select(
            "row", "doc_id", "text_key", "source", "block", "from_word",
            (F.least(last, block_start + block_words) - F.greatest(F.col("first"), block_start)).alias("words"),
        )
    )
    return sizes, fragments


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 256,
    shards: int = 256,
    seed: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents of all sources to target weights.

    Returns (mixture, documents). The mixture has one row per document fragment and slot:
    shard, slot, source, block, row, doc_id, text_key, from_word, words. ``documents`` has one
    row per row of ``docs``: row, doc_id, text_key, source, size, source_size and target. Null texts have no words and
    a null source is a source of its own. Documents without words are in no slot. Rows that
    repeat a doc_id are mixed as separate documents. The same input gives the same mixture.

    One row per source is collected to draw the shards; there are at least ``shards`` of them.
    """
    sizes, fragments = source_fragments(spark, docs, block_words)
    totals = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = target_sizes(totals, weights, share, most)
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    blocks = [-(-totals[s] // block_words) for s in order]
    # A target at the limit takes every block the same number of times.
    quotas = [
        round(target[s] / totals[s] * k) if totals[s] else 0 for s, k in zip(order, blocks, strict=True)
    ]
    shards = max(shards, -(-sum(quotas) // SHARD_SLOTS))
    counts = draw_shards(quotas, shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    rng = np.random.default_rng(seed + 1)
    passes = math.ceil(most) + 1
    steps = [[{"step": _multiplier(k, rng), "shift": int(rng.integers(0, max(1, k)))} for _ in range(passes)] for k in blocks]
    draws = [
        {"shard": shard, "source": s, "blocks": blocks[i], "first": int(first[shard, i]), "slots": int(counts[shard, i]), "steps": steps[i]}
        for shard in range(shards)
        for i, s in enumerate(order)
        if counts[shard, i]
    ]
    # As Arrow tables, which start no Python workers on the executors.
    drawn = spark.createDataFrame(pa.Table.from_pylist(draws, DRAWS))
    turn = F.expr("steps[cast(number div blocks as int)]")
    slots = (
        drawn.repartition("shard", "source")
        .withColumn("number", F.explode(F.expr("sequence(first, first + slots - 1)")))
        .withColumn("turn", turn)
        .select(
            "shard",
            F.col("number").alias("slot"),
            F.col("source").alias("slot_source"),
            F.expr(
                "cast((cast(number % blocks as decimal(18,0)) * cast(turn.step as decimal(18,0)) + turn.shift)"
                " % blocks as long)"
            ).alias("slot_block"),
        )
    )
    # Slots look few before they are counted out, so Spark might broadcast them.
    mixture = slots.hint("merge").join(
        fragments,
        F.col("slot_source").eqNullSafe(F.col("source")) & (F.col("slot_block") == F.col("block")),
    ).select("shard", "slot", "source", "block", "row", "doc_id", "text_key", "from_word", "words")
    targets = [{"of_source": s, "source_size": totals[s], "target": float(target[s])} for s in order]
    plan = spark.createDataFrame(pa.Table.from_pylist(targets, TARGETS))
    documents = sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
    return mixture, documents


def taken_words(mixture: DataFrame, documents: DataFrame) -> DataFrame:
    """Words the mixture takes from each document, repeats counted; 0 where it takes none."""
    taken = mixture.groupBy(F.col("row").alias("of_row")).agg(F.sum("words").alias("taken"))
    return documents.join(taken, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def _cut(at: int):
    """Replaces each row, with lists of first words and numbers of words in front, by one row
    for each run of words, cut from the text in column ``at``. A text's words are found once."""
    word = re.compile(WORD.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, held = [], [], 0
            whole = batch.select(range(2, batch.num_columns))
            # Without the text, which would be copied whole for each of its runs.
            others = [whole.column(k) for k in range(whole.num_columns) if k != at]

            def done() -> pa.RecordBatch:
                taken = [column.take(pa.array(rows, pa.int64())) for column in others]
                taken.insert(at, pa.array(texts, pa.binary()).cast(whole.schema.field(at).type))
                return pa.RecordBatch.from_arrays(taken, schema=whole.schema)

            for i, (firsts, counts) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                text = whole.column(at)[i].as_py().encode()
                starts = [m.start() for m in word.finditer(text)]
                for first, count in zip(firsts, counts, strict=True):
                    if count == len(starts):
                        part = text
                    else:
                        part = text[starts[first] : starts[first + count] if first + count < len(starts) else None]
                    texts.append(part)
                    rows.append(i)
                    held += len(part)
                    if held > BATCH_BYTES:
                        yield done()
                        texts, rows, held = [], [], 0
            if rows:
                yield done()

    return cut


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixture as documents: one row per unbroken run of words that it takes from a
    document, as often as it takes it, with the columns of ``docs``.

    A document taken whole keeps its text as it is; a part of it keeps the separators
    between its words. ``n_chars``, where present, is counted anew. Documents without words or
    without a doc_id aren't in it. Rows that repeat doc_id and text are mixed as separate
    documents; their runs are cut from one of them. An empty table gives an empty result."""
    mixture, _ = mix_sources(spark, docs, **options)
    used = mixture.groupBy("row", "doc_id", "text_key", "from_word", "words").count()
    copies = used.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    so_far = Window.partitionBy("row", "copy").orderBy("from_word").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        copies.withColumn("run", F.col("from_word") + F.col("words") - F.sum("words").over(so_far))
        .groupBy("row", "copy", "run", "doc_id", "text_key")
        .agg(F.min("from_word").alias("first"), F.sum("words").alias("count"))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        # No more runs than the document has blocks, times the passes over its source.
        .agg(F.sort_array(F.collect_list(F.struct("first", "count"))).alias("runs"))
    )
    one = drop_repeats(spark, docs)
    found = one.join(runs, (one["doc_id"] == runs["id"]) & (text_key(one["text"]) == runs["key"]))
    # Numbered names, as a column of ``docs`` may have any name.
    cut = found.select(runs["runs"]["first"], runs["runs"]["count"], *[one[c] for c in docs.columns]).toDF(
        "firsts", "counts", *[f"column_{i}" for i in range(len(docs.columns))]
    )
    cut = cut.mapInArrow(_cut(docs.columns.index("text")), docs.schema)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
