"""Structured Streaming jobs over published sale extracts.

Extracts arrive as Parquet files in a landing folder; the stream reads them with the
declared line schema, in arrival order. An extract may have any number of files; a
micro-batch takes up to ``FILES_PER_BATCH`` of them, which tasks share. Every job keeps
its progress in a checkpoint location, so a stopped job resumes where it stopped:

* ``ingest_apartment_sales`` appends apartment sales with their unit price to a
  Parquet sink, whose commit log makes every line appear exactly once.
* ``merge_republished_lines`` upserts each extract into one line table keyed by line
  identity (all columns but the line id and publication fields); each batch writes
  a new version of the table, so re-running a batch rewrites the same version.
* ``zone_month_activity`` keeps monthly counts and price sums per postal code in
  Spark's state store; the state is bounded by zones x months, and no watermark
  drops late lines, which update their own month.
* ``enrich_arriving_sales`` joins each batch to the fixed station table with the
  grid-based nearest-station search and writes the batch's rows under its batch id.

``latest_version`` and ``batch_outputs`` read the results back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrondi.functions.columns import nan_to_null_all, unit_price
from arrondi.operators.cleaning import filter_sales, replace_value
from arrondi.operators.geo import nearest_sites
from arrondi.sources.schemas import LINE_IDENTITY, MUTATIONS

# Files of a micro-batch. Each batch of an upsert writes the line table anew, so batches are few and large.
FILES_PER_BATCH = 200

INGEST_COLUMNS = (
    "row_id", "id_mutation", "date_mutation", "code_postal", "valeur_fonciere", "surface_reelle_bati",
    "nombre_pieces_principales", "longitude", "latitude", "price_per_sqrtm", "extract_year", "loaded_at",
)


def extract_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Sale lines of the extracts landing in ``landing``, read with the declared schema."""
    stream = (
        spark.readStream.schema(MUTATIONS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )
    return nan_to_null_all(stream)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def ingest_apartment_sales(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> None:
    """Append every apartment sale of the landed extracts, with its unit price, to ``sink``."""
    lines = replace_value(filter_sales(extract_stream(spark, landing)), ["nombre_pieces_principales"])
    priced = lines.withColumn("price_per_sqrtm", unit_price()).select(*INGEST_COLUMNS)
    query = (
        priced.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    _finish(query)


def _version_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"version={batch_id:012d}")


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None before the first batch."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    if not done:
        return None
    return spark.read.parquet(os.path.join(table, max(done)))


def upsert_lines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per line identity: the row id, extract year and publication time of its
    earliest publication (lowest row id on a tie); nulls compare equal in the identity."""
    rows = batch if current is None else current.unionByName(batch)
    first = F.min_by(F.struct("row_id", "extract_year", "loaded_at"), F.struct("loaded_at", "row_id"))
    merged = rows.groupBy(*LINE_IDENTITY).agg(first.alias("__first"))
    return merged.select(
        F.col("__first.row_id").alias("row_id"), *LINE_IDENTITY,
        F.col("__first.extract_year").alias("extract_year"), F.col("__first.loaded_at").alias("loaded_at"),
    )


def merge_republished_lines(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Upsert every landed extract into the versioned line table ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, table)
        if current is not None:
            current = current.select(*MUTATIONS.fieldNames())
        upsert_lines(current, batch.select(*MUTATIONS.fieldNames())).write.mode("overwrite").parquet(
            _version_path(table, batch_id))

    query = (
        extract_stream(spark, landing).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _finish(query)


def zone_month_activity(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Keep per postal code and sale month the apartment-sale count, priced count and price sum."""
    lines = replace_value(filter_sales(extract_stream(spark, landing)), ["nombre_pieces_principales"])
    counted = lines.where(F.col("code_postal").isNotNull()).groupBy(
        "code_postal", F.year("date_mutation").alias("year"), F.month("date_mutation").alias("month")
    ).agg(
        F.count("*").alias("line_count"),
        F.count("valeur_fonciere").alias("priced_count"),
        F.sum(unit_price()).alias("price_sum"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_path(table, batch_id))

    query = (
        counted.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _finish(query)


def activity_table(spark: SparkSession, table: str) -> DataFrame:
    """The current month table with the mean unit price of priced lines."""
    current = latest_version(spark, table)
    return current.select(
        "code_postal", "year", "month", "line_count", "priced_count",
        F.try_divide(F.col("price_sum"), F.col("priced_count").cast("double")).alias("mean_price_per_sqrtm"),
    )


def enrich_arriving_sales(spark: SparkSession, landing: str, stations: DataFrame, output: str, checkpoint: str) -> None:
    """Attach the nearest station and the 300 m / 500 m station counts to each arriving apartment sale."""
    lines = replace_value(filter_sales(extract_stream(spark, landing)), ["nombre_pieces_principales"])
    located = lines.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "row_id", "longitude", "latitude")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        near = nearest_sites(batch, stations, k=1, count_radii=(0.3, 0.5))
        first = F.element_at("nearest", 1)
        near.select(
            "row_id", first["site_id"].alias("station_row_id"), first["distance_km"].alias("distance_km"),
            F.col("count_300m").cast("int").alias("metro_count_300m"),
            F.col("count_500m").cast("int").alias("metro_count_500m"),
        ).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id:012d}"))

    query = (
        located.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _finish(query)


def batch_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Every batch's rows of a batch-keyed output folder."""
    return spark.read.parquet(output).drop("batch")
