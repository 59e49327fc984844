"""Writing and reading back layer tables (silver and marts).

Every write replaces the whole table (``overwrite``), so a rerun, or a rerun
after a failed run, leaves the same table.  Layout options are opt-in:

* ``files``: rebalance to about equal row counts per file.  This adds a full
  shuffle of the table, so it is off by default.
* ``partition_by``: one directory per value (e.g. pickup year), so later reads
  prune whole partitions.
* ``max_records_per_file``: caps file size without any shuffle.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide work folder: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir``) to shared
    storage.  Only a local-mode session without one gets a fresh local
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    if not root:
        try:
            sc = spark.sparkContext
        except Exception:
            sc = None
        current = sc.getCheckpointDir() if sc is not None else None
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the build outputs")
        import tempfile

        root = tempfile.mkdtemp(prefix="tripmarts-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root, one per call."""
    return f"{shared_work_root(spark)}/tripmarts/{name}-{uuid.uuid4().hex[:12]}"


def fixed_location(spark: SparkSession, name: str, source: str) -> str:
    """The one folder for table ``name`` built from ``source``, under the shared work root.

    Building the table again replaces it, which invalidates DataFrames that still read the old copy.
    """
    return f"{shared_work_root(spark)}/tripmarts/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate results that several outputs read: each later use
    reads the checkpointed files instead of recomputing from the sources, and
    a lost executor does not force a rescan.
    """
    spark = df.sparkSession
    root = shared_work_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy."""
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored layer table; nothing is recomputed.

    Passing the schema it was written with skips schema inference.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def audit_count(spark: SparkSession, path: str, schema: StructType | None = None) -> int:
    """Re-read what was written and count its rows."""
    return read_back(spark, path, schema).count()


def publish(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write a mart, replacing its earlier copy, and serve the stored copy sorted."""
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema).orderBy(*order_by)


class SplitSize:
    """Temporarily cap Parquet read splits, e.g. 32 MB for highly compressed input.

    Split planning happens when an action starts, so wrap the action::

        with SplitSize(spark, 32 * 1024 * 1024):
            write_table(df, path)
    """

    KEY = "spark.sql.files.maxPartitionBytes"

    def __init__(self, spark: SparkSession, max_bytes: int | None):
        self.spark, self.max_bytes, self.saved = spark, max_bytes, None

    def __enter__(self) -> "SplitSize":
        if self.max_bytes:
            self.saved = self.spark.conf.get(self.KEY)
            self.spark.conf.set(self.KEY, str(self.max_bytes))
        return self

    def __exit__(self, *exc) -> None:
        if self.max_bytes:
            self.spark.conf.set(self.KEY, self.saved)
