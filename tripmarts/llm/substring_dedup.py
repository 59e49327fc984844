"""Remove long word sequences that an earlier document already has.

Pass one counts, pass two decides.  A 50-word window can only repeat if its 34-word parts do, so
each window is represented by the part with the lowest hash (neighbouring windows mostly share
it), and each partition of documents sketches the parts it holds, once per document.  Adding the
partitions' sketches gives a count-min sketch of the corpus.  It may overestimate how many
documents hold a part, never underestimate.  The second pass takes only windows whose part seems to
occur in two documents, and groups those exactly, by 96 bits of hashes of all their words.  Among
10^13 different windows, the chance that any two share those bits is below one in 1,000.

The sketch grows with the corpus, so it holds back as many windows in a large one as in a small
one.  While it is small it travels to the tasks as a bitmap.  Beyond that size it stays a table, and
every text is joined to those of its own cells that repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from tripmarts.llm.bitmaps import gather_bitmap, marked
from tripmarts.sources.sinks import fresh_location, read_back, write_table

WINDOW_WORDS = 50
# The sketch has about one cell per 8 bytes of text in each of its two rows (a power of two).
LEAST_CELLS = 1 << 16
# Up to this many cells a row, its bitmap (128 MB then) is sent to the tasks.
SENT_CELLS = 1 << 29
_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(n, factor, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def window_hashes(words: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, in time independent of ``length``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    size = 1 << max(10, int(len(words)).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return _mixed((sums[length:] - sums[:-length]) * down[:n])


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` neighbours."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _parts(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the lowest hash among its parts of two thirds its length."""
    part = (2 * window + 2) // 3
    return _lowest(window_hashes(hashes, part), window - part + 1)


def _cells(parts: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A part's cell in each of the sketch's two rows (the second row follows the first)."""
    mixed = _mixed(parts)
    mask = np.uint64(cells - 1)
    turned = mixed >> np.uint64(33) | mixed << np.uint64(31)
    return (mixed & mask).astype(np.int64), (turned & mask).astype(np.int64) + cells


def _touched(text: bytes | None, window: int, cells: int) -> list[np.ndarray]:
    """The different cells that a text touches in each row of the sketch."""
    words = text.split() if text else []
    if len(words) < window:
        return []
    return [np.unique(row) for row in _cells(np.unique(_parts(_word_hashes(words), window)), cells)]


def _sketch(window: int, cells: int):
    """Each partition's sketch: how many of its documents touch each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            cell, number = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(number)], ["cell", "documents"])

        for batch in batches:
            for text in batch["text"]:
                held += _touched(text.as_py(), window, cells)
            if sum(map(len, held)) > 1 << 21:
                yield counted()
        if held:
            yield counted()

    return count


def repeated_cells(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """Bitmap of the sketch cells that two documents or more touch."""
    sketches = docs.select("text").mapInArrow(_sketch(window, cells), "cell bigint, documents bigint")
    merged = sketches.groupBy("cell").agg(F.sum("documents").alias("documents"))
    return gather_bitmap(merged.where("documents > 1").select("cell"), 2 * cells)


def _cells_by_text(window: int, cells: int):
    """The cells that each text touches, with the text's key."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                for row in _touched(text.as_py(), window, cells):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), key)), pa.array(row)], ["key", "cell"])

    return listed


def with_own_repeated_cells(texts: DataFrame, window: int, cells: int) -> DataFrame:
    """Add to each text, as ``cells``, those of its cells that two documents or more touch.

    Equal texts are counted together before anything is joined, and both sides of the joins are
    stored, so that Spark can split a cell or a text that very many documents have.
    """
    texts = texts.withColumn("key", F.xxhash64("text"))
    touched = _stored(
        texts.select("key", "text")
        .mapInArrow(_cells_by_text(window, cells), "key bigint, cell bigint")
        .groupBy("key", "cell")
        .agg(F.count("*").alias("documents")),
        "touched-cells",
    )
    sketch = touched.groupBy("cell").agg(F.sum("documents").alias("documents"))
    repeated = _stored(sketch.where("documents > 1").select("cell"), "repeated-cells")
    own = touched.join(repeated, "cell").groupBy("key").agg(F.collect_list("cell").alias("cells"))
    return texts.join(_stored(own, "repeated-cells-by-text"), "key", "left").drop("key")


def _scan(window: int, cells: int, repeated: np.ndarray | None):
    """Word count and hash of each document; if some of its windows seem to repeat, its words and a bit per window.

    Repeated cells are looked up in the bitmap, or without one among the document's own ``cells``.
    """

    def seems_repeated(words: list[bytes], own: np.ndarray | None) -> np.ndarray:
        if len(words) < window or (repeated is None and own is None):
            return np.zeros(0, dtype=bool)
        one, other = _cells(_parts(_word_hashes(words), window), cells)
        if repeated is None:
            return np.isin(one, own) & np.isin(other, own)
        return marked(repeated, one) & marked(repeated, other)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = ZstdCompressor().compress  # these words are stored and shuffled
        for batch in batches:
            for low in range(0, len(batch), 512):
                rows = []
                for doc_id, text, own in batch[low : low + 512][["doc_id", "text", "cells"]].itertuples(index=False):
                    words = text.split() if text else []
                    joined = b" ".join(words)
                    seen = seems_repeated(words, own)
                    found = (pack(joined), np.packbits(seen).tobytes()) if seen.any() else (None, None)
                    rows.append((doc_id, len(words), hashlib.sha256(joined).hexdigest(), *found))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "sha256", "words", "seen"])

    return scan


def _windows(window: int):
    """The different windows of a text that seem to repeat, each with the hash of all its words."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        for batch in batches:
            for row, doc_id, text, seen in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "words", "seen"))):
                hashes = _word_hashes(unpack(text).split(b" "))
                start = np.flatnonzero(np.unpackbits(np.frombuffer(seen, dtype=np.uint8)))
                words, once = np.unique(window_hashes(hashes, window)[start], return_index=True)
                start = start[once]
                check = window_hashes(hashes, window, _CHECK_BASE)[start] >> np.uint64(32)
                same = np.ones(len(start), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (words.view(np.int64), check.astype(np.uint32).view(np.int32), same * doc_id, same * row, start.astype(np.int32))],
                    ["words", "check", "doc_id", "row", "start"],
                )

    return list_windows


def _cut(window: int):
    """Leave out the words covered by the windows that start at the given places, or by equal ones."""

    @F.pandas_udf("n_removed bigint, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        unpack = ZstdDecompressor().decompress
        for texts, starts in batches:
            rows = []
            for text, begin in zip(texts, starts):
                if begin is None:
                    rows.append((0, None))
                    continue
                words = unpack(text).split(b" ")
                found = window_hashes(_word_hashes(words), window)
                begin = np.flatnonzero(np.isin(found, found[begin]))
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + window, -1)
                keep = np.cumsum(edge[:-1]) == 0
                kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k)
                rows.append((len(words) - int(keep.sum()), kept.decode()))
            yield pd.DataFrame(rows, columns=["n_removed", "kept"])

    return cut


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet in the shared work folder, where texts take half the space of a checkpoint."""
    path = fresh_location(df.sparkSession, name)
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, what is left once passages that an earlier document has are removed.

    ``docs`` needs ``doc_id`` and ``text``; smaller ids come earlier.  A word goes if it lies in
    a run of ``window`` words that also starts somewhere in an earlier document.  Runs are judged
    on the texts as given, not on what is left of them.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (the remaining words with single spaces; NULL if nothing was removed,
    as the text then stands) and ``kept_sha256`` of the remaining words.

    NULL and empty texts have no words.  Repeats within one document stay, and rows that repeat an
    id count as one document in this.  Rows without an id are kept whole and take nothing away.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(LEAST_CELLS, 1 << (size // 8).bit_length())
    if cells <= SENT_CELLS:
        repeated = repeated_cells(texts, window, cells)
        texts = texts.withColumn("cells", F.lit(None).cast("array<bigint>"))
    else:
        repeated = None
        texts = with_own_repeated_cells(texts, window, cells)
    scanned = _stored(
        texts.mapInPandas(
            _scan(window, cells, repeated), "doc_id bigint, n_words bigint, sha256 string, words binary, seen binary"
        ),
        "scanned-texts",
    )
    # Equal texts are judged once, as the one with the smallest id.
    different = _stored(
        scanned.where("words is not null and doc_id is not null")
        .groupBy("sha256")
        .agg(F.min("doc_id").alias("doc_id"), F.first("words").alias("words"), F.first("seen").alias("seen"))
        .withColumn("row", F.monotonically_increasing_id()),
        "different-texts",
    )
    windows = different.select("row", "doc_id", "words", "seen").mapInArrow(
        _windows(window), "words bigint, check int, doc_id bigint, row bigint, start int"
    )
    # Stored, so that Spark can split the join where one window is in very many documents.
    shared = windows.groupBy("words", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = _stored(shared.where("first < last").drop("last"), "shared-windows")
    later = windows.join(first, ["words", "check"]).where("doc_id > first")
    covers = later.groupBy("row").agg(F.collect_list("start").alias("covers"))  # at most a document's words
    cut = different.join(covers, "row", "left").select(
        "sha256", F.col("doc_id").alias("first"), F.when(F.col("covers").isNotNull(), _cut(window)("words", "covers")).alias("cut")
    )
    nothing = F.lit(0).cast("bigint")
    copied = F.col("first") < F.col("doc_id")
    own = F.col("first") == F.col("doc_id")
    kept = F.when(copied, "").when(own, F.col("cut.kept"))
    return scanned.drop("words", "seen").join(cut, "sha256", "left").select(
        "doc_id",
        "n_words",
        F.when(copied, F.col("n_words")).when(own, F.coalesce("cut.n_removed", nothing)).otherwise(nothing).alias("n_removed"),
        kept.alias("kept"),
        F.coalesce(F.sha2(kept.cast("binary"), 256), "sha256").alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as 50-word repeats, and a digest of the words kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).drop("kept")
