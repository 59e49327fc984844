"""Compress vectors to short codes, in whole numbers that come out the same on every machine.

Components become integers, vectors are cut into equal parts, and each part is replaced by the
number of the nearest entry in its position's codebook.  Codebooks start from given vectors and
move to the mean of what they attract, some rounds long.

Distances come from matrix products in float64, which are exact only below 2^53.  So integers are
broken into limbs so short that no sum of limb products reaches that bound, and the products are
put together again as 64-bit integers.  Numbers as small as usual need a single limb.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, row_limit_holds
from tripmarts.sources.sinks import fresh_location, read_back, write_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Vectors compared at once, which bounds the table of distances.
_TOGETHER = 4096


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits to the base 2^``bits``, lowest first, as floats; the last one keeps the sign."""
    out = []
    while numbers.size and (numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits):
        out.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*out, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exact as long as the result fits 64 bits."""
    bits = (52 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), dtype=np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the first nearest entry of ``book``, and the squared distance."""
    distances = (parts * parts).sum(axis=1)[:, None] - 2 * exact_products(parts, book) + (book * book).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best]


def largest_component(size: int) -> int:
    """The largest integer that all ``size`` components may have for distances to fit 64 bits."""
    return math.isqrt((1 << 61) // max(size, 1))


def whole_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be coded, and their components as integers, one row each."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    values = pc.list_flatten(vectors.filter(right)).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    usable = np.flatnonzero(right.to_numpy(zero_copy_only=False))[finite]
    most = largest_component(size)
    return usable, np.clip(np.floor(values[finite] * SCALE), -most, most).astype(np.int64)


def _in_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """``parts`` x rows x components; a last part that is too short is filled with zeros."""
    width = -(-rows.shape[1] // parts)
    padded = np.pad(rows, ((0, 0), (0, width * parts - rows.shape[1])))
    return padded.reshape(len(rows), parts, width).transpose(1, 0, 2)


def _attracted(books: np.ndarray, size: int):
    """Each task's sums and counts of the parts that are nearest to each entry, as numbered cells."""
    n_parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last component counts the parts.
        sums = np.zeros((n_parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = whole_vectors(batch["vector"], size)[1]
            for low in range(0, len(rows), _TOGETHER):
                for total, part, book in zip(sums, _in_parts(rows[low : low + _TOGETHER], n_parts), books):
                    np.add.at(total, nearest(part, book)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell])], ["cell", "total"])

    return add


def moved_codebooks(vectors: DataFrame, books: np.ndarray, size: int) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    n_parts, entries, width = books.shape
    cells = vectors.select("vector").mapInArrow(_attracted(books, size), "cell bigint, total bigint")
    sums = np.zeros(n_parts * entries * (width + 1), dtype=np.int64)
    for row in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect():  # as many rows as the codebooks have numbers
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(n_parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def first_codebooks(vectors: DataFrame, size: int, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Codebooks of the parts of the vectors with the smallest ids."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size("vector") == size) & ~bad)
    chosen = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    rows = whole_vectors(pa.array([r["vector"] for r in chosen], pa.list_(pa.float64())), size)[1]
    return np.ascontiguousarray(_in_parts(rows, parts))


def _coder(books: np.ndarray, size: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = 2 * len(books)
        for batch in batches:
            usable, rows = whole_vectors(batch["vector"], size)
            for low in range(0, len(rows), _TOGETHER):
                found = [nearest(p, b) for p, b in zip(_in_parts(rows[low : low + _TOGETHER], len(books)), books)]
                packed = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                error = np.sum([distance for _, distance in found], axis=0)
                row = pa.array(usable[low : low + _TOGETHER])
                codes = pa.array([packed[i : i + digits] for i in range(0, len(packed), digits)])
                yield pa.RecordBatch.from_arrays([batch["doc"].take(row), codes, pa.array(error)], ["doc", "code", "error"])

    return code


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_codes(
    vectors: DataFrame, *, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's code and error, and the codebooks (parts x entries x components).

    ``vectors`` needs ``vec_id`` and the array column ``vector``.  The result holds its other
    columns in one struct ``doc``, with ``code`` (two hex digits per part) and ``error`` (squared
    distance between the integers and what the code stands for).  It is stored once.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out, as are those
    that are not as long as most are (the longer on ties).  Components become ``floor(256 x)``, held within a bound that
    keeps distances within 64 bits (about 700,000 for 64 components).  With fewer vectors than
    ``entries`` (256 at most) the codebooks are shorter.  Rows that repeat an id are all coded.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits per part, so there can be 1 to 256 entries")
    rest = [c for c in vectors.columns if c != vector]
    known = vectors.select(F.struct(*rest).alias("doc"), "vec_id", F.col(vector).cast("array<double>").alias("vector"))
    lengths = known.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else parts
    books = first_codebooks(known, size, parts, entries)
    if books.shape[1]:
        for _ in range(rounds):
            books = moved_codebooks(known, books, size)
    else:
        known = known.limit(0)
    schema = StructType([known.schema["doc"]]).add("code", "string").add("error", "long")
    path = fresh_location(vectors.sparkSession, "vector-codes")
    coded = known.select("doc", "vector").mapInArrow(_coder(books, size), schema)
    write_table(coded, path)
    return read_back(vectors.sparkSession, path, coded.schema), books


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, its label's summed error, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = with_codes(vectors)
    rows = coded.select("doc.vec_id", "doc.label", "code", "error")
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    side = F.broadcast(labels) if row_limit_holds(labels, BROADCAST_ROW_LIMIT) else labels
    return rows.join(side, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
