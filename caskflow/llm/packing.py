"""Tokenised documents packed into sequences of a fixed length.

Pieces are spread over partitions. Each partition packs its pieces by best fit, longest
first, and bounds from below the number of sequences that its pieces need, by dual
feasible functions. A partition that meets its bound is certified and settles all but its
emptiest sequence. A partition with a gap releases its loosely filled sequences. Released
pieces are dealt out anew to fewer partitions, which pack again, until one partition is
left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import materialize

GROUP_PIECES = 20_000
TIGHT = 0.98
ROUNDS = 6


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least.

    The best of two families of dual feasible functions: lengths over capacity - t count
    as whole sequences while those under t count nothing, and lengths rounded down to
    multiples of 1/k of a sequence where they aren't one of 1/(k+1).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    above = np.cumsum(counts[::-1])[::-1]
    mass = np.cumsum((counts * sizes)[::-1])[::-1]
    t = np.arange(1, capacity // 2 + 1)
    whole = above[capacity - t + 1]
    best = max(int(mass[0]), int((whole * capacity + mass[t] - mass[capacity - t + 1]).max(initial=0)))
    bound = -(-best // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        bound = max(bound, -(-int((counts * value).sum()) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            r = length + (fitting & -fitting).bit_length() - 1
            s = with_room[r].pop()
            if not with_room[r]:
                rooms ^= 1 << r
        else:
            r, s = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = s, capacity - r
        room[s] = r - length
        with_room[r - length].append(s)
        rooms |= 1 << (r - length)
    return sequence, offset, np.array(room, np.int64)


def _pack_group(capacity: int, number: int, last: bool):
    """The packing of one partition in round ``number``; the last round settles all."""

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece_key", ignore_index=True)
        lengths = pieces["length"].to_numpy(np.int64)
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        settled = np.ones(len(room), bool)
        if not last:
            if len(room) > lower_bound(lengths, capacity):
                settled = room <= (1 - TIGHT) * capacity
            settled[room.argmax()] = False
        group = int(pieces["part"].iat[0])
        return pd.DataFrame(
            {
                "piece_key": pieces["piece_key"],
                "length": lengths,
                "sequence_id": ((number << 56) | (group << 24)) + sequence,
                "offset": offset,
                "settled": settled[sequence],
            }
        )

    return pack


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence and the place in it of each: sequence_id, offset.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its columns stay. Rows
    may repeat: each row is a piece of its own. Sequences are filled without gaps from
    offset 0. An empty table gives an empty result.
    """
    keyed = materialize(spark, pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pack_pieces")
    waiting = keyed.select("piece_key", F.col("length").cast("long").alias("length"))
    schema = "piece_key long, length long, sequence_id long, offset long, settled boolean"
    settled = []
    for number in range(ROUNDS):
        groups = math.ceil(waiting.count() / GROUP_PIECES)
        last = groups <= 1 or number == ROUNDS - 1
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("piece_key", F.lit(number)), F.lit(max(1, groups))))
        packed = materialize(
            spark, dealt.groupBy("part").applyInPandas(_pack_group(capacity, number, last), schema), "pack_round"
        )
        settled.append(packed.where("settled"))
        if last:
            break
        waiting = packed.where("not settled").select("piece_key", "length")
    placed = settled[0]
    for more in settled[1:]:
        placed = placed.unionByName(more)
    return keyed.join(placed.select("piece_key", "sequence_id", "offset"), "piece_key").drop("piece_key")
