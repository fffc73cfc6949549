"""Reuse of tables that several jobs of one session read.

A job such as sale cleaning is written once per session and input folder to the
shared checkpoint folder; later jobs read the written table instead of repeating
the work. Writing also cuts the lineage, so a lost executor recomputes from the
table rather than from the raw scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrondi.session import work_path

_TABLES: dict[tuple[str, str, str], str] = {}
_STATE: dict[tuple[str, str, str], dict[str, str]] = {}


def stored(spark: SparkSession, name: str, base_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build, write and remember a table the first time; read the written copy afterwards."""
    key = (spark.sparkContext.applicationId, name, base_dir)
    path = _TABLES.get(key)
    if path is None:
        path = work_path(spark, name)
        build().write.mode("error").parquet(path)
        _TABLES[key] = path
    return spark.read.parquet(path)


def remembered_state(spark: SparkSession, name: str, base_dir: str, build: Callable[[], dict[str, str]]) -> dict[str, str]:
    """Fitted state (a name-to-location map) built once per session and input folder."""
    key = (spark.sparkContext.applicationId, name, base_dir)
    if key not in _STATE:
        _STATE[key] = build()
    return dict(_STATE[key])


def forget(spark: SparkSession) -> None:
    """Forget the tables and fitted state remembered for this session, so the next use rebuilds them."""
    app = spark.sparkContext.applicationId
    for store in (_TABLES, _STATE):
        for key in [k for k in store if k[0] == app]:
            del store[key]
