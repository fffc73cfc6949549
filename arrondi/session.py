"""Session-level helpers: shared work folders, size-checked broadcasts, lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Row limit under which a derived lookup table is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Byte limit of the same.
DEFAULT_BROADCAST_BYTES = 128 << 20
# Rows a core under which a table is dealt to all cores before costly work on each row.
SMALL_ROWS_PER_CORE = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because work tables and streaming
    checkpoints have to survive the loss of any executor. Only a local session
    without the setting gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared, fault-tolerant folder is required on a cluster"
        )
    local = tempfile.mkdtemp(prefix="arrondi-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's table or files."""
    root = checkpoint_root(spark)
    return os.path.join(root, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used in iterative operators (tree levels, clustering rounds, widening searches)
    and for small lookup tables read several times, so a lost executor recomputes
    from the written table rather than from the scan. One job computes the plan;
    a reliable RDD checkpoint would compute it twice.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def bytes_at_most(df: DataFrame, rows: int, limit: int) -> bool:
    """True when at most ``rows`` rows of ``df`` take at most ``limit`` bytes; texts and arrays are measured."""
    varied = [f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType))]
    if not varied:
        return 8 * len(df.columns) * rows <= limit
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in varied]))
    return (df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking its rows and bytes.

    Beyond either limit the table is returned unhinted and the join falls back to a
    shuffle join, which adaptive execution can still split when keys are skewed.
    """
    rows = df.limit(max_rows + 1).count()
    if rows <= max_rows and bytes_at_most(df, rows, max_bytes):
        return F.broadcast(df)
    return df


def spread_if_small(df: DataFrame) -> DataFrame:
    """Deal the rows of a small stored table evenly to all cores; a large one has enough partitions already."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    small = df.limit(cores * SMALL_ROWS_PER_CORE + 1).count() <= cores * SMALL_ROWS_PER_CORE
    return df.repartition(cores) if small else df
