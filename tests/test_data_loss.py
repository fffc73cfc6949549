"""Cases in which rows or digits could get lost without an error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrondi.models.preprocessing import one_hot_categories
from arrondi.operators.splits import chronological_split
from arrondi.models.boosting import stopping_round
from arrondi.sources.export import export_csv_per_group
from arrondi.sources.tables import read_csv_extracts


def test_split_tells_large_ids_apart(spark):
    rows = spark.range(2**60, 2**60 + 10).select(F.col("id").alias("row_id"), F.lit("2024-01-01").cast("date").alias("date_mutation"))
    split = {r.row_id - 2**60: r.split for r in chronological_split(rows).collect()}
    assert split == {k: "train" if k < 8 else "test" for k in range(10)}


def test_export_keeps_all_rows_in_one_file(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        files = export_csv_per_group(spark.range(25), str(tmp_path), F.lit("all.csv"), ["id"], [F.col("id")])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(files) == 1
    assert (tmp_path / "all.csv").read_text().split() == ["id", *map(str, range(25))]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    # Made-up extracts: columns in different orders, one missing, and odd text.
    (tmp_path / "a.csv").write_text('code_postal,row_id,valeur_fonciere,adresse_nom_voie\n75011,1,2.5,"RUE ""A"", B"\n,2,NaN," NA "\n')
    (tmp_path / "b.csv").write_text('adresse_nom_voie,row_id,code_postal\n"",3,75001\n')
    columns = ("code_postal", "valeur_fonciere", "adresse_nom_voie")
    rows = read_csv_extracts(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], columns).drop("extract_year")
    assert sorted(map(tuple, rows.collect())) == [(1, 75011, 2.5, 'RUE "A", B'), (2, None, None, " NA "), (3, 75001, None, None)]


@pytest.mark.parametrize("losses, found", [([3, 2, 2.5, 2.4, 2.3, 1], (2, True)), ([3, 2, 2.5, 1], (4, False)), ([1], (1, False))])
def test_boosting_stops_at_the_first_long_gap(losses, found):
    assert stopping_round(losses, 3) == found


def test_indicators_come_from_training_rows_only(spark):
    panel = spark.createDataFrame([("train", 1, 2), ("train", 2, 10), ("test", 3, 7), ("train", 4, 9)], "split string, k int, month int")
    rows = one_hot_categories(panel, ["k"], ["month"]).collect()
    assert {(r.k, r.feature) for r in rows if r.value == 1} == {(1, "cat__month_2"), (4, "cat__month_9")}
    assert len(rows) == 8
