"""CSV export of report tables, one named file per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fs(spark, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def export_csv_per_group(
    df: DataFrame,
    folder: str,
    file_name: Column,
    columns: Sequence[str],
    order: Sequence[Column],
) -> list[str]:
    """Write one headed UTF-8 CSV per distinct ``file_name`` into ``folder``, rows in ``order``.

    Each group's rows go to one task (a report per model is bounded by its panel cells),
    sorted inside the task, then the single part file is given its final name.
    Returns the written file paths. If a group came out in several parts, an error is raised
    and the parts are left in place.
    """
    spark = df.sparkSession
    staged = f"{folder}/_staged"
    (
        df.select(file_name.alias("__file"), *columns)
        .repartition("__file")
        .sortWithinPartitions("__file", *order)
        .write.partitionBy("__file")
        .option("header", True).option("encoding", "UTF-8").option("maxRecordsPerFile", 0)
        .csv(staged)
    )
    fs, root = _fs(spark, staged)
    jvm = spark._jvm
    written = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("__file="):
            continue
        target_name = name[len("__file="):]
        target_name = jvm.java.net.URLDecoder.decode(target_name, "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{target_name}")
        if len(parts) != 1:
            raise RuntimeError(f"{target_name} was written in {len(parts)} parts, which are in {status.getPath()}")
        if not fs.rename(parts[0], target):
            raise RuntimeError(f"{parts[0]} could not be moved to {target}")
        written.append(target.toString())
    fs.delete(root, True)
    return sorted(written)


def read_csv_report(df_like_spark, path: str, schema: str) -> DataFrame:
    """Read back an exported report with a declared schema."""
    return df_like_spark.read.schema(schema).option("header", True).csv(path)


def position_in_order(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based line number of each row inside its group, in ``order``."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
