"""Readers and writers of the project's tables.

Tables are Parquet files named ``<table>.parquet`` inside a folder. Every read
declares its schema, so a missing column reads as null instead of shifting others,
and floating NaN is turned into null at the boundary.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.functions.columns import nan_to_null_all
from arrondi.sources.schemas import MUTATIONS, SALE_COLUMNS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema; NaN becomes null."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return nan_to_null_all(reader.parquet(table_path(base_dir, name)))


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """One published CSV file, or a folder of files with one header, as sale lines.

    Columns are matched by their name in the header; a column that the file lacks is null.
    Empty fields and NaN are null, all other text stays as it is. A number or date that can't
    be read raises an error.
    """
    text = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8", enforceSchema=False).csv(path)
    found = {name.strip(): F.nullif(F.col(f"`{name}`"), F.lit("")) for name in text.columns}
    return nan_to_null_all(
        text.select(*[found.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MUTATIONS.fields])
    )


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Stack extracts by column name, keeping repeats; a column absent from one is null there."""
    if not extracts:
        raise ValueError("no extract to stack")
    out = extracts[0]
    for df in extracts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_sales_extracts(spark: SparkSession, base_dir: str, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """The lines of all yearly extracts in ``mutations``, read with the declared schema in one scan.

    Keeps ``row_id``, ``extract_year`` and the eleven columns the cleaning job uses;
    values are unchanged and nothing is deduplicated.
    """
    return read_table(spark, base_dir, "mutations").select("row_id", "extract_year", *columns)


def read_csv_extracts(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Yearly CSV files, each read by its own header, stacked by column name."""
    extracts = [read_csv_extract(spark, p).select("row_id", "extract_year", *columns) for p in paths]
    return union_extracts(extracts)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Persist a table as Parquet (optionally partitioned) or as headed CSV without an index column."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(
            header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
    else:
        writer.parquet(path)
    return path
