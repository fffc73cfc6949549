"""Every query with reference SQL returns the same rows as the SQL does in DuckDB."""

from __future__ import annotations

import os

import pytest

from arrondi.plans import evaluation, features, saved_models, sales, spatial
from tests.oracle import assert_same_rows

CASES = [
    (sales.zone_month_median_price, sales.ZONE_MONTH_MEDIAN_PRICE_SQL),
    (sales.clean_sales, sales.CLEAN_SALES_SQL),
    (sales.read_sales, sales.READ_SALES_EXTRACTS_SQL),
    (sales.filter_apartment_sales, sales.FILTER_APARTMENT_SALES_SQL),
    (sales.impute_price_by_zone_median, sales.IMPUTE_PRICE_BY_ZONE_MEDIAN_SQL),
    (sales.price_iqr_fence, sales.PRICE_FENCE_SQL),
    (sales.price_quantiles, sales.PRICE_QUANTILES_SQL),
    (sales.null_counts, sales.NULL_COUNTS_SQL),
    (spatial.clean_stations, spatial.CLEAN_STATIONS_SQL),
    (spatial.nearest_station, spatial.NEAREST_STATION_SQL),
    (spatial.nearest_k_stations, spatial.NEAREST_K_STATIONS_SQL),
    (spatial.stations_within_radius, spatial.STATIONS_WITHIN_RADIUS_SQL),
    (spatial.station_counts_within_radii, spatial.STATION_COUNTS_WITHIN_RADII_SQL),
    (spatial.enrich_sales, spatial.ENRICH_SALES_SQL),
    (features.assign_nearest_centroid, features.ASSIGN_NEAREST_CENTROID_SQL),
    (features.cluster_summary, features.CLUSTER_SUMMARY_SQL),
    (features.chronological_split, features.CHRONOLOGICAL_SPLIT_SQL),
    (features.station_statistics, features.STATION_STATISTICS_SQL),
    (features.station_relative_features, features.STATION_RELATIVE_FEATURES_SQL),
    (features.market_activity_features, features.MARKET_ACTIVITY_FEATURES_SQL),
    (features.monthly_mean_panel, features.MONTHLY_MEAN_PANEL_SQL),
    (features.expanding_time_folds, features.EXPANDING_TIME_FOLDS_SQL),
    (features.split_summary, features.SPLIT_SUMMARY_SQL),
    (features.panel_without_cluster, features.PANEL_WITHOUT_CLUSTER_SQL),
    (evaluation.latest_panel_scores, evaluation.LATEST_PANEL_SCORES_SQL),
    (evaluation.residuals, evaluation.RESIDUALS_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.error_summary, evaluation.ERROR_SUMMARY_SQL),
    (evaluation.error_by_zone, evaluation.ERROR_BY_ZONE_SQL),
    (evaluation.error_by_period, evaluation.ERROR_BY_PERIOD_SQL),
    (evaluation.error_histogram, evaluation.ERROR_HISTOGRAM_SQL),
    (evaluation.prediction_range, evaluation.PREDICTION_RANGE_SQL),
    (evaluation.extreme_predictions, evaluation.EXTREME_PREDICTIONS_SQL),
    (evaluation.top_zones, evaluation.TOP_ZONES_SQL),
    (evaluation.filter_results, evaluation.FILTER_RESULTS_SQL),
    (evaluation.distinct_filter_values, evaluation.DISTINCT_FILTER_VALUES_SQL),
    (evaluation.export_report_csv, evaluation.EXPORT_REPORT_CSV_SQL),
    (saved_models.split_importance, saved_models.SPLIT_IMPORTANCE_SQL),
    (saved_models.rank_features, saved_models.RANK_FEATURES_SQL),
    (saved_models.load_model_bundles, saved_models.LOAD_MODEL_BUNDLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(query(spark, base), sql, base)
