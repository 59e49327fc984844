"""Draw documents so that their words are spread like those of a target corpus.

A text's features are its words and pairs of neighbouring words, hashed into buckets.  A bucket
gains by being more frequent in the target than in the documents, and a document's weight is the
mean gain of its features.  Adding Gumbel noise to the weights and taking the highest sums draws
without replacement, in proportion to the weights' exponentials.

Weights are added up on bits.  The documents' bucket counts become bit planes, one per binary digit
of a count, with one bit per bucket.  The gains become planes as well, the last one for the sign.
ANDing two planes and counting the ones says how often two digits meet; times their powers of two,
these counts add up to the exact sum of gains in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.llm.decontamination import folded_words
from tripmarts.sources.sinks import fresh_location, read_back, write_table

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN_PERCENT = 25
# Gains are thousandths of a natural logarithm, rounded down.
GAIN_SCALE = 1000
# Texts whose planes are made together.
_TOGETHER = 64
_PLACE_BITS = 33  # of a row number, those that count within its partition


def feature_buckets(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word, then of every two neighbours joined by a space."""
    if not words:
        return np.zeros(0, dtype=np.int64)
    single = list(map(crc32, words))
    # A checksum can be carried on, so pairs need no joined text.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    hashes = np.empty(2 * len(words) - 1, dtype=np.int64)
    hashes[: len(words)] = single
    hashes[len(words) :] = np.fromiter(pairs, dtype=np.int64, count=len(words) - 1)
    return hashes % buckets


def _count_features(buckets: int):
    """Each task's features per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(folded_words(text.as_py()), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return count


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_features(buckets), "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, from the buckets' counts in both corpora."""
    n = float(len(source))
    every_source, every_target = float(source.sum()) + n, float(target.sum()) + n
    odds = ((t + 1.0) * every_source / ((s + 1.0) * every_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(GAIN_SCALE * math.log(x)) for x in odds], dtype=np.int64)


def _packed(cells: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Rows of ``width`` bits in 64-bit words, with the given (different) cells set."""
    bits = np.bincount(cells >> 3, weights=1 << (cells & 7), minlength=rows * width // 8)
    return bits.astype(np.uint8).view(np.uint64).reshape(rows, width // 64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains in two's complement: each binary digit's value and the buckets that have it."""
    digits = int(np.abs(gains).max(initial=0)).bit_length()
    width = -(-len(gains) // 64) * 64
    return [
        (-(1 << digits) if d == digits else 1 << d, _packed(np.flatnonzero(gains >> d & 1), 1, width)[0])
        for d in range(digits + 1)
    ]


def summed_gains(features: list[np.ndarray], planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each text's feature buckets, the exact sum of their gains."""
    rows, width = len(features), 64 * len(planes[0][1])
    cells = np.concatenate([buckets + i * width for i, buckets in enumerate(features)])
    cells, counts = np.unique(cells, return_counts=True)
    out = np.zeros(rows, dtype=np.int64)
    for digit in range(int(counts.max(initial=0)).bit_length()):
        counted = _packed(cells[counts >> digit & 1 == 1], rows, width)
        for value, plane in planes:
            out += (value << digit) * np.bitwise_count(counted & plane).sum(axis=1, dtype=np.int64)
    return out


def _weigher(gains: np.ndarray):
    planes, buckets = gain_planes(gains), len(gains)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [np.zeros((0, 3), dtype=np.int64)]
            for low in range(0, len(texts), _TOGETHER):
                features = [feature_buckets(folded_words(t), buckets) for t in texts.iloc[low : low + _TOGETHER]]
                n = np.array([len(f) for f in features], dtype=np.int64)
                parts.append(np.stack([(n + 1) // 2, n, summed_gains(features, planes) // np.maximum(n, 1)], axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(seed: int, key: Column) -> Column:
    """Thousandths of a Gumbel-distributed number that depends only on the seed and ``key``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:").cast("binary"), key.cast("string").cast("binary")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_importance(
    docs: DataFrame, target: DataFrame, *, column: str = "importance", buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Add one struct column: ``n_words, n_features, weight, score`` (the weight with noise).

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``.  Words are runs of ASCII
    letters (in lower case), digits and non-ASCII characters.  NULL and empty texts have no
    features and weight 0.  Equal ids draw the same noise; rows without an id draw theirs from the
    text.  An empty target leaves every bucket equally wanted but for how common it is.  All other
    columns pass through, and a column already called ``column`` is replaced.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    noise = gumbel_noise(seed, F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit("")))
    return docs.withColumn(column, _weigher(gains)(F.col("text").cast("binary"))).withColumn(
        column, F.col(column).withField("score", F.col(f"{column}.weight") + noise)
    )


def with_draw(
    scored: DataFrame, *, column: str = "importance", rank: str = "rank",
    percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Number the drawn documents 1, 2, 3, ... from the highest score; NULL for all others.

    Drawn are ``percent`` in a hundred (rounded down) of the documents with at least
    ``least_words`` words.  Of equal scores the smaller ``doc_id`` comes first.  ``scored`` comes
    from ``with_importance`` and is stored once, so drop columns that aren't needed, such as texts.

    The sort is spread over tasks by ranges of the score.  A row's rank is its place in its range
    plus the sizes of the ranges before, which is one number per task.
    """
    spark = scored.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_location(spark, name)
        write_table(df, path)
        return read_back(spark, path, df.schema)

    rest = [c for c in scored.columns if c != rank]
    rows = stored(scored.select(F.struct(*rest).alias("doc")), "scored-documents")
    enough = F.coalesce(F.col(f"doc.{column}.n_words") >= least_words, F.lit(False))
    order = (F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row"))
    sortable = rows.where(enough).select(
        "doc", F.col(f"doc.{column}.score").alias("score"), "doc.doc_id", F.monotonically_increasing_id().alias("row")
    )
    in_order = sortable.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(in_order.select("doc", F.monotonically_increasing_id().alias("place")), "ranked-documents")
    part = F.shiftright("place", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    all_parts = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(all_parts.orderBy("part")) - F.col("size")).alias("before"),
        F.floor(F.sum("size").over(all_parts) * percent / 100).alias("drawn"),
    )
    number = F.col("before") + F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "doc.*", F.when(number <= F.col("drawn"), number).alias(rank)
    )
    return ranked.unionByName(rows.where(~enough).select("doc.*", F.lit(None).cast("bigint").alias(rank)))


def resampled(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents with their columns unchanged; ``options`` are those of ``with_draw``."""
    column, rank = "importance", "rank"
    while {column, rank} & set(docs.columns):
        column, rank = f"{column}_", f"{rank}_"
    drawn = with_draw(with_importance(docs, target, column=column), column=column, rank=rank, **options)
    return drawn.where(F.col(rank).isNotNull()).select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's language, and its rank if it is drawn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = with_importance(docs, spark.read.parquet(f"{root}/benchmark.parquet")).drop("text")
    return with_draw(scored).select("doc_id", "importance.n_features", "importance.weight", "importance.score", "rank")
