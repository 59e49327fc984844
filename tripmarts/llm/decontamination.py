"""Find benchmark passages inside documents, to keep test items out of training data.

A passage is a run of consecutive words of a benchmark item.  Documents are searched for all
passages at once in the Wu-Manber way, with words as the alphabet: a shift table over short
blocks of words says how far the search may jump, blocks that can end a passage select a bucket
by their hash, and a direct comparison confirms each occurrence.  The search reads a document
once and needs no shuffle; the tables travel to the tasks, in parts of a bounded size.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.sources.sinks import materialize

PASSAGE_WORDS = 13
# One part of the search tables holds passages of at most about this much benchmark text, and takes
# some ten times as many bytes.
PART_CHARS = 20_000_000
BLOCK_WORDS = 3
HITS = "n_words bigint, spans array<struct<start: int, stop: int>>, items array<string>"

# ASCII letters are lower-cased, digits and all non-ASCII bytes stay, everything else separates.
_FOLD = bytes(
    b if chr(b).isdigit() or chr(b).islower() or b >= 0x80 else b + 32 if chr(b).isupper() else 32
    for b in range(128)
) + bytes(range(128, 256))


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


def _cells(mask: int, one, two=0, three=0):
    """Where a block of word numbers stands in the tables; works on whole columns of blocks too."""
    mixed = one * 73856093 + two * 19349663 + three * 83492791
    return (mixed ^ mixed >> 15) & mask


class PassageTable:
    """Shift table and suffix buckets for all passages of ``length`` words, as flat arrays.

    Words are numbered from 1.  ``texts`` holds the items' words, and a passage is known by where
    it starts there.  Equal passages are kept once, with all items that own them.
    """

    def __init__(self, length: int, items: list[tuple[int, list[int]]]):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.longest_jump = length - self.block + 1
        words = np.concatenate([np.array(found, dtype=np.int32) for _, found in items])
        sizes = np.array([len(found) - length + 1 for _, found in items])
        before = np.cumsum([0, *(len(found) for _, found in items[:-1])])
        starts = np.concatenate([np.arange(n) + at for n, at in zip(sizes, before)])
        owners = np.repeat(np.array([item for item, _ in items], dtype=np.int32), sizes)
        runs = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        _, first, same = np.unique(runs, axis=0, return_index=True, return_inverse=True)
        runs, places = runs[first].astype(np.int64), starts[first]

        self.mask = (1 << max(10, (4 * len(runs)).bit_length())) - 1
        jumps = np.full(self.mask + 1, min(self.longest_jump, 255), dtype=np.uint8)
        for stop in range(self.block, length + 1):
            np.minimum.at(jumps, _cells(self.mask, *runs[:, stop - self.block : stop].T), min(length - stop, 255))
        self.jumps = jumps.tobytes()
        suffix = _cells(self.mask, *runs[:, -self.block :].T)
        order = np.argsort(suffix, kind="stable")
        # Bucket c holds the passages from bucket[c] up to bucket[c + 1].
        self.bucket = array("I", np.searchsorted(suffix[order], np.arange(self.mask + 2)).astype(np.uint32).tobytes())
        self.places = array("I", places[order].astype(np.uint32).tobytes())
        self.texts = array("i", words.tobytes())
        renamed = np.empty_like(order)
        renamed[order] = np.arange(len(order))
        pairs = np.unique(np.stack([renamed[same.ravel()], owners]), axis=1)
        self.owner_from = array("I", np.searchsorted(pairs[0], np.arange(len(runs) + 1)).astype(np.uint32).tobytes())
        self.owners = array("i", pairs[1].astype(np.int32).tobytes())

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, array]]:
        """Start of every place where one of the passages occurs, and the numbers of its items."""
        length, block, jumps, mask = self.length, self.block, self.jumps, self.mask
        stop = length
        while stop <= len(words):
            if not words[stop - 1]:  # no passage has this word
                stop += length
                continue
            cell = _cells(mask, *words[stop - block : stop])
            jump = jumps[cell]
            if jump:
                stop += jump
                continue
            start = stop - length
            for passage in range(self.bucket[cell], self.bucket[cell + 1]):
                place = self.places[passage]
                if self.texts[place] == words[start] and self.texts[place : place + length].tolist() == words[start:stop]:
                    yield start, self.owners[self.owner_from[passage] : self.owner_from[passage + 1]]
            stop += 1


class PassageSearch:
    """All passages of a set of items, with one table per passage length."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names: list[str | None] = []
        by_length: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            if words:  # an item shorter than the window is one passage
                by_length[min(window, len(words))].append((len(self.names), words))
                self.names.append(name)
        self.tables = [PassageTable(length, found) for length, found in sorted(by_length.items())]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of all occurrences, and the names of the items that own them."""
        numbered = list(map(self.numbers.get, words, repeat(0)))
        spans, owners = [], set()
        for table in self.tables:
            for start, items in table.occurrences(numbered):
                spans.append((start, start + table.length))
                owners.update(items)
        return spans, {self.names[i] for i in owners} - {None}


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _scanner(search: PassageSearch):
    """A column function that adds one part's occurrences to those found so far."""

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for text, spans, items in zip(texts, earlier["spans"], earlier["items"]):
                words = folded_words(text)
                found, names = search.find(words)
                found += [(s["start"], s["stop"]) for s in spans]
                names.update(items)
                rows.append((len(words), [{"start": a, "stop": b} for a, b in _merged(found)], sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, *, hits: str = "hits", window: int = PASSAGE_WORDS
) -> DataFrame:
    """Add to each document what it shares with the benchmark, as one struct column ``hits``.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.  The struct holds
    ``n_words``, ``spans`` (merged, half-open word ranges inside occurring passages) and
    ``items`` (ids, as sorted strings, of the items that own those passages).

    NULL and empty texts have no words and no hits.  An item without an id marks words but is
    not listed.  Repeated rows are each judged; other columns pass through, and a column that is
    already called ``hits`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // PART_CHARS
    empty = F.struct(
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    out = docs.withColumn(hits, empty)
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part) if parts > 1 else items
        search = PassageSearch(((r["id"], r["text"]) for r in mine.collect()), window)
        out = out.withColumn(hits, _scanner(search)(F.col("text").cast("binary"), F.col(hits)))
        if parts > 1:  # one part in a task's memory at a time
            out = materialize(out)
    return out


def words_hit(hits: str = "hits") -> Column:
    """Number of words inside occurring passages."""
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(hits: str = "hits") -> Column:
    """At least a twentieth of the words, and at least one, lie inside benchmark passages."""
    return (words_hit(hits) > 0) & (20 * words_hit(hits) >= F.col(f"{hits}.n_words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    hits = "hits"
    while hits in docs.columns:
        hits += "_"
    return with_benchmark_hits(docs, benchmark, hits=hits).where(~is_contaminated(hits)).drop(hits)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from, verdict.

    The items are given as their number and as the SHA-256 of their comma-joined ids.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        words_hit().alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
