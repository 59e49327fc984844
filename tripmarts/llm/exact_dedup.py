"""Find documents with equal texts by Grace hashing: partition until a bucket fits a table in memory.

Each read task first looks its texts up in a table of bounded size, so a text that fills a third of
the corpus leaves a task once per filling of that table, however many copies there are.  What
remains is spilled as a stored table.  The spilled texts are dealt into buckets by hash; buckets
whose different texts don't fit into memory are spilled and dealt again by another hash, until all
do.  Tasks then take their buckets one after another and compare texts in a table again.

The tables are Python dictionaries: open addressing by hash, with a comparison of the whole text
before two count as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmarts.sources.sinks import fresh_location, read_back, write_table

# A table in memory holds at most about this many bytes of different texts ...
TABLE_BYTES = 64 << 20
# ... and, in the read tasks, as many documents.
TABLE_ROWS = 100_000
# What an entry takes besides its text.
_ENTRY_BYTES = 300


def _first_tables(table_bytes: int, table_rows: int):
    """Every document with the number of its text in this task, and every such text once per table.

    ``best`` is the row to keep: the largest id, NULL being the least, then the latest row.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = number = TaskContext.get().partitionId() << 33
        table: dict[bytes, list] = {}  # text -> number, copies, best row
        held = rows = 0
        kinds: dict[str, pa.DataType] = {}

        def record(**columns: list | pa.Array) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            types = {
                "doc": kinds["doc"], "row": pa.int64(), "number": pa.int64(), "text": pa.binary(), "size": pa.int64(),
                "sha256": pa.string(), "copies": pa.int64(),
                "best": pa.struct([("known", pa.bool_()), ("doc_id", kinds["id"]), ("row", pa.int64())]),
            }
            arrays = [
                columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns.get(c, [None] * size), t)
                for c, t in types.items()
            ]
            return pa.RecordBatch.from_arrays(arrays, list(types))

        def spilled() -> Iterator[pa.RecordBatch]:
            texts = list(table)
            for low in range(0, len(texts), 1000):
                some = texts[low : low + 1000]
                found = [table[t] for t in some]
                yield record(
                    number=[f[0] for f in found], text=some, size=[len(t) + _ENTRY_BYTES for t in some],
                    sha256=[hashlib.sha256(t).hexdigest() for t in some], copies=[f[1] for f in found],
                    best=[dict(zip(("known", "doc_id", "row"), f[2])) for f in found],
                )
            table.clear()

        for batch in batches:
            kinds.update(doc=batch["doc"].type, id=batch["doc_id"].type)
            first, numbers = row, []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                content = (text.as_py() or b"").lower()  # of bytes, this changes A to Z only
                mine = (doc_id is not None, doc_id, row)
                entry = table.get(content)
                if entry is None:
                    entry = table[content] = [number, 0, mine]
                    number += 1
                    held += len(content) + _ENTRY_BYTES
                entry[1] += 1
                entry[2] = max(entry[2], mine)
                numbers.append(entry[0])
                row, rows = row + 1, rows + 1
                if held >= table_bytes or rows >= table_rows:
                    yield from spilled()
                    held = rows = 0
            yield record(doc=batch["doc"], row=list(range(first, row)), number=numbers)
        if table:
            yield from spilled()

    return group


def _bucket_tables(found: pa.Schema):
    """Match texts bucket by bucket: for each, how many copies there are in all and which row to keep."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}  # text -> copies, best row, digest, numbers
        now, done = None, []

        def finish() -> None:
            for copies, best, sha256, numbers in table.values():
                kept = dict(zip(("known", "doc_id", "row"), best))
                done.extend({"number": n, "copies": copies, "best": kept, "sha256": sha256} for n in numbers)
            table.clear()

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("bucket", "number", "copies", "best", "sha256"))
            for text, bucket, number, copies, best, sha256 in zip(batch["text"], *columns):
                if bucket != now:
                    finish()
                    now = bucket
                mine = tuple(best.values())
                entry = table.setdefault(text.as_py(), [0, mine, sha256, []])
                entry[0] += copies
                entry[1] = max(entry[1], mine)
                entry[3].append(number)
            yield pa.RecordBatch.from_pylist(done, found)
            done.clear()
        finish()
        yield pa.RecordBatch.from_pylist(done, found)

    return match


def _matched(texts: DataFrame, table_bytes: int) -> DataFrame:
    """``number, copies, best, sha256`` of all spilled texts, bucket by bucket."""
    spark = texts.sparkSession
    found = StructType([texts.schema[c] for c in ("number", "copies", "best", "sha256")])
    tables = _bucket_tables(to_arrow_schema(found))
    out, level = None, 0
    while True:
        total = texts.agg(F.sum("size")).first()[0] or 0
        buckets = 1 + 2 * total // table_bytes
        dealt = texts.withColumn("bucket", F.pmod(F.xxhash64(F.lit(level), "sha256"), F.lit(buckets)))
        # Copies from several tasks take the place of one text.
        different = dealt.groupBy("bucket", F.xxhash64("sha256").alias("key")).agg(F.max("size").alias("size"))
        load = different.groupBy("bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
        path = fresh_location(spark, "crowded-buckets")
        write_table(load.where((F.col("size") > table_bytes) & (F.col("texts") > 1)).select("bucket"), path)
        crowded = read_back(spark, path)
        again = not crowded.isEmpty()
        fitting = dealt.join(crowded, "bucket", "left_anti") if again else dealt
        groups = fitting.drop("size").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(tables, found)
        out = groups if out is None else out.unionByName(groups)
        if not again:
            return out
        path = fresh_location(spark, "spilled-texts")
        write_table(dealt.join(crowded, "bucket", "left_semi").select(*texts.columns), path)
        texts, level = read_back(spark, path), level + 1


def with_equal_texts(
    docs: DataFrame, *, columns: list[str] | None = None, found: str = "equal",
    table_bytes: int = TABLE_BYTES, table_rows: int = TABLE_ROWS,
) -> DataFrame:
    """Add to each document what its text's copies are: a struct ``keep_id, copies, kept, sha256``.

    ``docs`` needs ``doc_id`` and ``text``; ``columns`` names those to return (all by default).
    Texts are equal if they are the same once A to Z are in lower case; ``sha256`` is a digest of
    that form.  Of ``copies`` equal texts, the row with the largest ``doc_id`` is ``kept``, whose
    id is ``keep_id``.  If several rows have that id, one of them is kept.  Rows without an id go
    first, so ``keep_id`` is NULL only where no copy has an id.  NULL texts count as empty.

    A column already called ``found`` is replaced.
    """
    spark = docs.sparkSession
    names = [c for c in columns or docs.columns if c != found]
    given = docs.select(F.struct(*names).alias("doc"), "doc_id", F.col("text").cast("binary").alias("text"))
    best = StructType().add("known", "boolean").add("doc_id", given.schema["doc_id"].dataType).add("row", "long")
    schema = StructType().add("doc", given.schema["doc"].dataType).add("row", "long").add("number", "long")
    schema.add("text", "binary").add("size", "long").add("sha256", "string").add("copies", "long").add("best", best)
    path = fresh_location(spark, "spilled-texts")
    write_table(given.mapInArrow(_first_tables(table_bytes, table_rows), schema), path)
    spilled = read_back(spark, path)
    groups = _matched(spilled.where("sha256 is not null").drop("doc", "row"), table_bytes)
    rows = spilled.where("row is not null").select("doc", "row", "number")
    equal = F.struct(
        F.col("best.doc_id").alias("keep_id"), "copies", (F.col("best.row") == F.col("row")).alias("kept"), "sha256"
    )
    return rows.join(groups, "number").select("doc.*", equal.alias(found))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged."""
    found = "equal"
    while found in docs.columns:
        found += "_"
    return with_equal_texts(docs, found=found).where(f"{found}.kept").drop(found)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which of its equal ones stays, how many there are, and their text's digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_equal_texts(docs, columns=["doc_id"]).select(
        "doc_id", "equal.keep_id", F.col("equal.copies").alias("group_size"), "equal.kept", F.col("equal.sha256").alias("text_sha256")
    )
