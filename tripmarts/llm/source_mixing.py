"""Mix sources to target weights by repeating each document a Poisson number of times.

A source's repetition rate is its target share of the output over its present share.  Each
document draws a number from a hash of its id, and inverting the Poisson distribution with its
source's rate turns that number into a count of copies.  A document's count depends only on its
id (or its content, if it has none), the seed and the rate, so reruns and lost executors give the same mixture.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripmarts.llm.names import free_names
from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, row_limit_holds
from tripmarts.sources.sinks import materialize

SEED = 20
# Weights grow with the square root of a source's size: large sources lead, small ones are heard.
SMOOTHING = 0.5


@F.pandas_udf(ArrayType(DoubleType()))
def _poisson_steps(rates: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where doubles reach 1."""

    def steps(rate: float) -> list[float]:
        out, total, k = [], 0.0, 0
        while k <= rate or total < 1 - 2**-50 and k < rate + 40 * math.sqrt(rate) + 40:
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
            out.append(min(total, 1.0))
            k += 1
        return out

    return rates.map(steps)


def hashed_uniform(*cols: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(2**53))


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, *, smoothing: float = SMOOTHING, epochs: float = 1.0
) -> DataFrame:
    """Mean copies per document of each source: ``source, size, target_share, rate``.

    Size counts text bytes.  ``weights`` gives target weights by source name (a source that is
    not named gets none and drops out); without it a weight is the size to the power of
    ``smoothing``.  The mixture holds about ``epochs`` times the bytes of ``docs``.  A NULL
    source is a source of its own.  Sources without any text get a rate of 1.
    """
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("double")
    sized = materialize(docs.groupBy("source").agg(size.alias("size")))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing)) * (F.col("size") > 0).cast("double")
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, F.coalesce("source", F.lit(""))), F.lit(0.0)) if weights else F.lit(0.0)
    sized = sized.withColumn("weight", weight.cast("double"))
    whole = sized.agg(F.sum("size").alias("bytes"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("weights"))
    total = whole.first()
    share = F.col("weight") / F.lit(total["weights"] or 1.0)
    rate = F.when(F.col("size") > 0, share * (epochs * (total["bytes"] or 0.0)) / F.greatest("size", F.lit(1.0)))
    return sized.select("source", "size", share.alias("target_share"), F.coalesce(rate, F.lit(1.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    smoothing: float = SMOOTHING,
    epochs: float = 1.0,
    seed: int = SEED,
    copy: str = "copy",
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are kept, and ``copy``
    numbers a document's copies from 1 (replacing a column of that name).  Rows that repeat an id draw the same count, and rows
    without an id draw by their content.  NULL texts have no bytes but take part.  The result is
    shuffled globally: copies are dealt to partitions by hash and ordered by hash within them.
    """
    of_source, steps_so_far, number, copies_wanted, place = free_names([*docs.columns, copy], "of_source", "steps", "drawn", "wanted", "place")
    steps = repetition_rates(docs, weights, smoothing=smoothing, epochs=epochs).select(
        F.col("source").alias(of_source), _poisson_steps("rate").alias(steps_so_far)
    )
    small = row_limit_holds(steps, BROADCAST_ROW_LIMIT // 100)
    no_id = F.col("doc_id").isNull()
    content = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    drawn = F.when(no_id, hashed_uniform(*content, seed=seed)).otherwise(hashed_uniform("doc_id", seed=seed))
    known = docs.join(F.broadcast(steps) if small else steps, F.col("source").eqNullSafe(F.col(of_source)))
    count = F.size(F.filter(steps_so_far, lambda p: p <= F.col(number)))
    copies = (
        known.withColumn(number, drawn)
        .withColumn(copies_wanted, count)
        .where(F.col(copies_wanted) > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), copies_wanted)))
        .drop(of_source, steps_so_far, number, copies_wanted)
    )
    by_content = F.xxhash64(F.lit(seed + 1), *[c for c in content if c != copy], copy)
    order = F.when(no_id, by_content).otherwise(F.xxhash64(F.lit(seed + 1), "doc_id", copy))
    return copies.withColumn(place, order).repartition(place).sortWithinPartitions(place).drop(place)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to square-root weights: every copy with its text, in training order."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "copy", "source", "text")
