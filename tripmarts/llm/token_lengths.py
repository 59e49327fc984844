"""Exact token counts of a corpus for every context limit, from one length histogram.

Documents are encoded once and counted by their encoded length.  The histogram is tiny next to
the corpus, and sums over its tail answer, for any limit, how many documents fit, how many tokens
truncation leaves, and which quantile the limit is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.sources.sinks import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary file travels to every task, so it may not be larger than this.
MOST_VOCABULARY_BYTES = 64 << 20
_LENGTHS_PER_BLOCK = 4096
# White space as the split pattern knows it, in runs too long for the pattern's look-ahead.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, vocabulary: bytes) -> int:
    """Tokens of a text of any length.

    The pattern takes a run of white space as one piece, but for its last character if more text
    follows, which goes with that text.  Long runs are cut out here by the same rule.
    """
    encoding = _encoding(vocabulary)
    total = at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[at : run.start()]))
        total += len(encoding._encode_single_piece(text[run.start() : end].encode()))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_counter(vocabulary: bytes):
    """A column function: tokens of a text, 0 for NULL.  Special tokens' names count as plain text."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(t, vocabulary) if t else 0 for t in texts], dtype="int64")

    return count


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the 50k byte-level one in the folder ``TOKENIZER_DIR``."""
    if not path:
        if not os.environ.get("TOKENIZER_DIR"):
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR to the folder that holds " + VOCABULARY)
        path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if os.path.getsize(path) > MOST_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MOST_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


def _sums_up_to(histogram: DataFrame, values: list[str]) -> DataFrame:
    """Running sums by length: within blocks of lengths, plus the sums of all blocks before."""
    blocks = histogram.withColumn("_block", F.floor(F.col("n_tokens") / _LENGTHS_PER_BLOCK))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = totals.select("_block", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy("_block").orderBy("n_tokens")
    return blocks.join(before, "_block").select(
        *histogram.columns, *[(F.sum(v).over(inside) + F.col(f"_{v}")).alias(f"{v}_up_to") for v in values]
    )


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each context limit means for documents with the given ``n_tokens``.

    One row per length that occurs, taken as a limit: ``documents`` of exactly that length,
    ``documents_within`` and ``tokens_within`` of the documents that fit, ``tokens_truncated``
    left when longer documents are cut to the limit, ``total_tokens`` of the corpus, and
    ``quantile``, the share of documents that fit.  For a limit between two rows, documents and
    tokens within are those of the row below it.  An empty table has no rows.
    """
    histogram = materialize(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))  # encode once
    histogram = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    whole = histogram.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("total_tokens"))
    summed = _sums_up_to(histogram, ["documents", "tokens"]).join(F.broadcast(whole))
    longer = F.col("all_documents") - F.col("documents_up_to")
    return summed.select(
        "n_tokens",
        "documents",
        F.col("documents_up_to").alias("documents_within"),
        F.col("tokens_up_to").alias("tokens_within"),
        (F.col("tokens_up_to") + longer * F.col("n_tokens")).alias("tokens_truncated"),
        "total_tokens",
        (F.col("documents_up_to") / F.col("all_documents")).alias("quantile"),
    )


def corpus_context_limits(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    count = token_counter(read_vocabulary(vocabulary))
    return context_limits(docs.select(count("text").alias("n_tokens")))
