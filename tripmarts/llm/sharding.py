"""Deal documents into equally full shards with a consistent-hash ring and bounded loads.

Every shard owns many virtual nodes on a ring.  A document hashes to a point of the ring and
goes to the next node clockwise; once that node's shard is full, documents continue clockwise to
the next shard with room.  Capacities add up to the number of documents, so all shards end full
and their counts differ by one at most, while most documents stay with their first choice when
the input or the number of shards changes.

Where the documents of an arc go depends only on how many documents each arc holds.  That table
has one row per virtual node, whatever the input, so the overflow is settled on it, and documents
then look up their place by their rank within their arc.  Ranks are counted within short pieces of
an arc, so no task sorts more than about one document in 65,536.

Neighbours on the ring, such as copies of one document, get slots far apart in their shard.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
NODES_PER_SHARD = 128
SEED = 7
# The ring has 2^32 points; a piece is 2^16 of them.
_PIECE_POINTS_LOG2 = 16


def ring_nodes(shards: int, nodes_per_shard: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order.  A shard's nodes never move."""

    def position(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=4).digest(), "big")

    return sorted((position(s, v), s) for s in range(shards) for v in range(nodes_per_shard))


def settle_overflow(owners: list[int], counts: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal each arc's documents to shards with room: ``(arc, first rank, shard, first slot)``.

    ``owners`` and ``counts`` give each arc's shard and documents.  In each sweep, what an arc
    still holds tries the next node clockwise.  The ranges of an arc follow each other, and the
    slots of a shard run from 0 without gaps.
    """
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    used, dealt = [0] * shards, [0] * len(owners)
    out = []
    open_arcs = [a for a, n in enumerate(counts) if n]
    hop = 0
    while open_arcs:
        left = []
        for arc in open_arcs:
            shard = owners[(arc + hop) % len(owners)]
            taken = min(counts[arc] - dealt[arc], capacity[shard] - used[shard])
            if taken:
                out.append((arc, dealt[arc], shard, used[shard]))
                dealt[arc] += taken
                used[shard] += taken
            if dealt[arc] < counts[arc]:
                left.append(arc)
        open_arcs, hop = left, hop + 1
    return out


def slot_stride(size: int) -> int:
    """A step that visits each of ``size`` slots once, with early steps far apart (the golden ratio)."""
    stride = max(1, round(size * 0.618034))
    while math.gcd(stride, size) > 1:
        stride += 1
    return stride


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, *, nodes_per_shard: int = NODES_PER_SHARD, seed: int = SEED
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place within the shard, from 0).

    ``docs`` needs ``doc_id``; columns already called ``shard`` or ``slot`` are replaced, all
    others are kept.  Rows that repeat an id lie together on the ring, may be split by a full
    shard, and get slots that are far apart.  Rows without an id are placed by their content.  Ties are broken by the row's content, and equal rows are
    interchangeable.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    nodes = ring_nodes(shards, nodes_per_shard)
    places = np.array([p for p, _ in nodes], dtype=np.int64)

    @F.pandas_udf("int")
    def next_node(points: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, points.to_numpy()) % len(places)).astype("int32")

    rest = [c for c in docs.columns if c not in ("shard", "slot")]
    content = F.xxhash64(*[c for c in rest if "map<" not in docs.schema[c].dataType.simpleString()])  # maps have no hash
    key = F.when(F.col("doc_id").isNull(), content).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    # The caller's columns travel in one struct, so that none clashes with those used here.
    placed = (
        docs.select(F.struct(*rest).alias("doc"), content.alias("content"), F.shiftrightunsigned(key, 32).alias("point"))
        .withColumn("arc", next_node("point"))
        .withColumn("piece", F.shiftright("point", _PIECE_POINTS_LOG2).cast("int"))
    )

    counts = [0] * len(nodes)
    pieces = []
    # At most one row per piece of the ring and one more per virtual node.
    for arc, piece, n in sorted(placed.groupBy("arc", "piece").count().collect()):
        pieces.append((arc, piece, counts[arc]))
        counts[arc] += n
    plan = settle_overflow([s for _, s in nodes], counts, shards)
    ranges: dict[int, list[tuple[int, int, int]]] = {}
    for a, rank, shard, slot in plan:
        ranges.setdefault(a, []).append((rank, shard, slot))
    dealt = spark.createDataFrame(
        list(ranges.items()), "arc int, ranges array<struct<rank: bigint, shard: int, slot: bigint>>"
    )
    before = spark.createDataFrame(pieces, "arc int, piece int, before bigint")
    order = Window.partitionBy("arc", "piece").orderBy("point", "doc.doc_id", "content")
    least, larger = divmod(sum(counts), shards)

    def spread(slot: Column, size: int) -> Column:
        return slot * F.lit(slot_stride(size)) % F.lit(max(size, 1))

    in_order = F.col("range.slot") + F.col("rank") - F.col("range.rank")
    slot = F.when(F.col("range.shard") < larger, spread(in_order, least + 1)).otherwise(spread(in_order, least))
    mine = F.element_at(F.filter("ranges", lambda r: r["rank"] <= F.col("rank")), -1)
    return (
        placed.withColumn("in_piece", F.row_number().over(order) - 1)
        .join(F.broadcast(before), ["arc", "piece"])
        .withColumn("rank", F.col("before") + F.col("in_piece"))
        .join(F.broadcast(dealt), "arc")
        .withColumn("range", mine)
        .select("doc.*", F.col("range.shard").alias("shard"), slot.alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot among 40 shards whose row counts differ by one at most.

    ``size`` is what a document takes in a shard: its UTF-8 bytes plus 16 for its header.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
