"""Streaming jobs over extracts landed by the test, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from arrondi.sources.schemas import MUTATIONS
from arrondi.streaming import jobs


def _line(row_id, year, nature="Vente", value=100000.0, area=40.0, rooms=2, code=75011, loaded=1):
    # Made-up sale lines for the test.
    return (row_id, f"{year}-{row_id}", dt.date(year, 3, 1), 1, nature, value, 1, None, "RUE A", "0001", code,
            "75111", "Paris 11e Arrondissement", "75111000AB0001", 1, None, 2, "Appartement", area, rooms, None,
            2.37, 48.86, year, dt.datetime(year, 6, loaded))


def _land(spark, rows, landing, name):
    staged = tempfile.mkdtemp(prefix="arrondi-stage-")
    out = os.path.join(staged, "t")
    spark.createDataFrame(rows, MUTATIONS).coalesce(1).write.parquet(out)
    shutil.copyfile(glob.glob(os.path.join(out, "part-*.parquet"))[0], os.path.join(landing, name))


def test_ingest_restart_keeps_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="arrondi-stream-")
    landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
    os.makedirs(landing)
    _land(spark, [_line(1, 2021), _line(2, 2021, nature="vente"), _line(3, 2021, rooms=0)], landing, "e1.parquet")
    jobs.ingest_apartment_sales(spark, landing, sink, ckpt)
    _land(spark, [_line(4, 2022), _line(5, 2022, value=None)], landing, "e2.parquet")
    jobs.ingest_apartment_sales(spark, landing, sink, ckpt)
    jobs.ingest_apartment_sales(spark, landing, sink, ckpt)
    got = {r["row_id"]: r for r in spark.read.parquet(sink).collect()}
    assert sorted(got) == [1, 3, 4, 5]
    assert got[3]["nombre_pieces_principales"] == 1 and got[5]["price_per_sqrtm"] is None
    assert got[1]["price_per_sqrtm"] == 2500.0


def test_upsert_stores_republished_lines_once(spark):
    root = tempfile.mkdtemp(prefix="arrondi-stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _land(spark, [_line(1, 2021, loaded=1), _line(2, 2021, code=75012)], landing, "e1.parquet")
    jobs.merge_republished_lines(spark, landing, table, ckpt)
    first = _line(1, 2021, loaded=1)
    republished = (7,) + first[1:-2] + (2022, dt.datetime(2022, 1, 5))
    _land(spark, [republished], landing, "e2.parquet")
    jobs.merge_republished_lines(spark, landing, table, ckpt)
    rows = jobs.latest_version(spark, table).orderBy("row_id").collect()
    assert [r["row_id"] for r in rows] == [1, 2] and rows[0]["extract_year"] == 2021


def test_zone_month_activity_counts_late_lines(spark):
    root = tempfile.mkdtemp(prefix="arrondi-stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    _land(spark, [_line(1, 2021), _line(2, 2021, value=None)], landing, "e1.parquet")
    jobs.zone_month_activity(spark, landing, table, ckpt)
    late = _line(3, 2021, value=80000.0)
    _land(spark, [late[:-2] + (2022, dt.datetime(2022, 9, 1))], landing, "e2.parquet")
    jobs.zone_month_activity(spark, landing, table, ckpt)
    row = jobs.activity_table(spark, table).where(F.col("year") == 2021).first()
    assert (row["line_count"], row["priced_count"]) == (3, 2)
    assert row["mean_price_per_sqrtm"] == (2500.0 + 2000.0) / 2


def test_one_batch_takes_all_files_of_an_extract(spark):
    root = tempfile.mkdtemp(prefix="arrondi-stream-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    spark.createDataFrame([_line(k, 2021) for k in range(6)], MUTATIONS).repartition(3, "row_id").write.parquet(landing)
    assert len(glob.glob(os.path.join(landing, "part-*.parquet"))) > 1
    jobs.merge_republished_lines(spark, landing, table, ckpt)
    assert os.listdir(table) == ["version=000000000000"]
    assert jobs.latest_version(spark, table).count() == 6
