"""Near-duplicate detection with SimHash fingerprints and anchors from a covering code.

The anchors are pairs of words of the binary Golay code over the first 46 bits of a fingerprint.
That code is perfect with radius 3, so every fingerprint has one home anchor within 6 bits, and a
fingerprint within ``d`` bits of it lies within 6 + ``d`` bits of the same anchor.  Each
fingerprint is therefore sent to all anchors within 6 + ``d`` bits and compared there with the
fingerprints at home, which finds every link.

Exact copies share a fingerprint and are compared once.  An anchor that is home to very many
different fingerprints would need too many comparisons, so the links among those are found by
meeting points instead: two fingerprints differ in 2 bits at most exactly when some 64-bit value
lies within 1 bit of both, and no value has more than 65 such neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType
from xxhash import xxh64_intdigest

from tripmarts.llm.bitmaps import gather_bitmap, marked
from tripmarts.llm.components import connected_components
from tripmarts.llm.names import free_names
from tripmarts.sources.sinks import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Anchors that are home to more different fingerprints than this are linked by meeting points.
CROWDED = 2_000

_BLOCK_BITS, _CHECK_BITS, _RADIUS = 23, 11, 3
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code
_ANCHORS = 1 << 2 * (_BLOCK_BITS - _CHECK_BITS)
_CHUNK = 1 << 13


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 majority votes over the hashes of all word shingles, repeats included.

    ASCII letters are lower-cased and words are separated by ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingle = min(shingle, len(words))
    total = len(words) - shingle + 1
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))), repeat(SEED))
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        chunk = np.fromiter(islice(hashes, _CHUNK), dtype=">u8", count=min(_CHUNK, total - start))
        bits = np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1)
        votes += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(votes * 2 > total).view(">u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        found = np.array([fingerprint(t) for t in texts], dtype=np.uint64)
        yield pd.Series(found.view(np.int64))


@lru_cache(maxsize=1)
def _code_tables(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes by half word, error patterns by syndrome and weight, and where those start."""

    def remainder(v: int) -> int:
        for bit in range(_BLOCK_BITS - 1, _CHECK_BITS - 1, -1):
            if v >> bit & 1:
                v ^= _GENERATOR << bit - _CHECK_BITS
        return v

    single = [remainder(1 << b) for b in range(_BLOCK_BITS)]
    syndrome = np.zeros(1 << _BLOCK_BITS, dtype=np.int16)
    for b, s in enumerate(single):
        syndrome[1 << b : 2 << b] = syndrome[: 1 << b] ^ s
    weight = np.bitwise_count(np.arange(1 << _BLOCK_BITS, dtype=np.uint32))
    errors = np.flatnonzero(weight <= reach)
    key = syndrome[errors].astype(np.int64) * (reach + 1) + weight[errors]
    order = np.argsort(key, kind="stable")
    starts = np.searchsorted(key[order], np.arange((1 << _CHECK_BITS) * (reach + 1) + 1))
    return syndrome, errors[order], starts


def _blocks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    v = prints.view(np.uint64)
    low = (1 << _BLOCK_BITS) - 1
    return (v >> np.uint64(41)).astype(np.int64), (v >> np.uint64(18)).astype(np.int64) & low


def _anchor(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A code word is known by its upper 12 bits, so a pair of code words takes 24 bits."""
    return first >> _CHECK_BITS << 12 | second >> _CHECK_BITS


def anchors_within(prints: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of fingerprint, anchor) for all anchors within ``reach`` bits of each fingerprint."""
    syndrome, errors, starts = _code_tables(reach)
    one, two = _blocks(prints)
    for w1 in range(reach + 1):
        k1 = syndrome[one].astype(np.int64) * (reach + 1) + w1
        n1 = starts[k1 + 1] - starts[k1]
        for w2 in range(reach + 1 - w1):
            k2 = syndrome[two].astype(np.int64) * (reach + 1) + w2
            n2 = starts[k2 + 1] - starts[k2]
            each = n1 * n2
            owner = np.repeat(np.arange(len(prints)), each)
            if len(owner):
                k = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
                e1 = errors[starts[k1][owner] + k // n2[owner]]
                e2 = errors[starts[k2][owner] + k % n2[owner]]
                yield owner, _anchor(one[owner] ^ e1, two[owner] ^ e2)


@F.pandas_udf(IntegerType())
def _home(prints: pd.Series) -> pd.Series:
    """The one anchor within 3 bits in each block."""
    values = prints.to_numpy()
    syndrome, errors, starts = _code_tables(2 * _RADIUS + MAX_DISTANCE)
    first = starts[:-1].reshape(1 << _CHECK_BITS, -1)[:, 0]  # the lightest error comes first
    one, two = _blocks(values)
    return pd.Series(_anchor(one ^ errors[first[syndrome[one]]], two ^ errors[first[syndrome[two]]]).astype(np.int32))


def _visits(occupied: np.ndarray, reach: int):
    """Send fingerprints to the anchors within reach that are home to any."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(start, _CHUNK)
                prints = part["print"].to_numpy()
                nodes = part["node"].to_numpy(zero_copy_only=False)
                for owner, anchor in anchors_within(prints, reach):
                    met = marked(occupied, anchor)
                    owner, anchor = owner[met], anchor[met]
                    if len(owner):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor.astype(np.int32)), pa.array(prints[owner]), pa.array(nodes[owner])],
                            ["anchor", "other_print", "other"],
                        )

    return visit


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints differ in 1 or 2 bits.

    ``prints`` holds each different fingerprint once, as ``print`` and ``node``.
    """
    homes = materialize(prints.where("node is not null").withColumn("anchor", _home("print")))
    residents = materialize(homes.groupBy("anchor").count())
    occupied = gather_bitmap(residents.select(F.col("anchor").alias("cell")), _ANCHORS)
    busy = residents.where(F.col("count") > crowded).select("anchor")
    some_busy = bool(busy.take(1))

    quiet = homes.join(busy, "anchor", "left_anti") if some_busy else homes
    visits = homes.select("print", "node").mapInArrow(
        _visits(occupied, 2 * _RADIUS + MAX_DISTANCE), "anchor int, other_print bigint, other bigint"
    )
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other_print")))
    links = (
        quiet.join(visits, "anchor")
        .where((apart > 0) & (apart <= MAX_DISTANCE))
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
    )
    if some_busy:
        near = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)])
        points = homes.join(busy, "anchor", "left_semi").select("node", F.explode(near).alias("point"))
        met = points.groupBy("point").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
        links = links.unionByName(met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")))
    return links


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints that differ in 2 bits or fewer are linked, and ``component_id`` is the smallest
    ``doc_id`` that can be reached over links.  Texts without words share fingerprint 0 and are
    linked like any other.  Rows that repeat an id count as one document.  Rows without an id are
    in the group of their own fingerprint but link nothing.  The fingerprint is given as a long.
    """
    text = F.col("text").cast("binary")
    printed = materialize(docs.select("doc_id", _fingerprints(text).alias("print")))
    prints = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("node")))
    joined = connected_components(fingerprint_links(prints))
    by_print = prints.join(joined, "node", "left").select(
        F.col("print"), F.coalesce("component", "node").alias("component_id")
    )
    return printed.join(by_print, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def fingerprint_hex(print: str | Column = "fingerprint") -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(print), 16, "0"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, columns unchanged.

    Groups are formed by fingerprints alone, so unrelated texts that share an id all stay.  Rows
    without an id can't be told apart, so they all stay.
    """
    text = F.col("text").cast("binary")
    known = docs.where("doc_id is not null")
    (content,) = free_names(docs.columns, "content")
    printed = materialize(known.select("doc_id", F.xxhash64(text).alias(content), _fingerprints(text).alias("print")))
    firsts = printed.groupBy("print").agg(F.min(F.struct("doc_id", content)).alias("first"))
    firsts = materialize(firsts.withColumn("node", F.col("print")))
    joined = connected_components(fingerprint_links(firsts.select("print", "node")))
    group = F.coalesce("component", "node")
    first = firsts.join(joined, "node", "left").groupBy(group.alias("group")).agg(F.min("first").alias("first"))
    kept = docs.withColumn(content, F.xxhash64(text)).join(first.select("first.*"), ["doc_id", content], "left_semi")
    return kept.dropDuplicates(["doc_id", content]).drop(content).unionByName(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", fingerprint_hex().alias("fingerprint"), "component_id")
