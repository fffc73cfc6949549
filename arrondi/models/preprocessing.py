"""Fitted preprocessing of the model panel: median fill, standard scaling, category indexing.

Each fitted transform is a small DataFrame of parameters (one row per feature or
category) learned from training rows only; applying it is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrondi.operators.quantiles import quantiles_long

# The 30 numeric panel features of the forests, in model input order.
FOREST_FEATURES = (
    "code_postal", "year", "month", "nombre_pieces_principales", "surface_reelle_bati", "surface_per_piece",
    "longitude", "latitude", "days_since_start", "dist_center", "nearest_metro_dist_km", "station_tx_count",
    "station_avg_surface", "station_surface_std", "station_median_surface", "station_avg_rooms",
    "station_rooms_std", "station_median_rooms", "station_surface_range", "surface_vs_station_avg",
    "rooms_vs_station_avg", "larger_than_station_median", "metro_count_300m", "metro_count_500m",
    "very_close_to_metro", "is_studio", "is_large", "transaction_count", "total_transactions_train",
    "market_activity_ratio",
)
TARGET = "price_per_sqrtm"


def fit_imputer(train: DataFrame, features: Sequence[str] = FOREST_FEATURES, strategy: str = "median") -> DataFrame:
    """Per feature: ``position`` and ``fill_value``, the exact median (or mean, or smallest
    most frequent value) of its non-null training values; null when there are none.
    An empty column's most frequent value is 0."""
    features = list(features)
    names = train.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    if strategy == "median":
        fitted = quantiles_long(train, features, [0.5]).select(F.col("measure").alias("feature"), F.col("value").alias("fill_value"))
    elif strategy == "mean":
        wide = train.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features])
        fitted = wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("fill_value")) for f in features])))
    elif strategy == "most_frequent":
        wide = train.agg(*[F.mode(F.col(f).cast("double"), deterministic=True).alias(f) for f in features])
        fitted = wide.select(F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit(0.0)).alias("fill_value")) for f in features
        ])))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return names.join(fitted, "feature", "left").select("feature", F.col("position").cast("int"), "fill_value")


def fill_columns(features: Sequence[str], fills: dict[str, float | None]) -> dict[str, F.Column]:
    return {f: F.coalesce(F.col(f).cast("double"), F.lit(fills.get(f))) for f in features}


def fit_scaler(train: DataFrame, fills: DataFrame, features: Sequence[str] = FOREST_FEATURES) -> DataFrame:
    """Per feature, on training rows filled with ``fills``: ``mean`` and ``scale``, the population
    standard deviation, 1 where it is 0."""
    features = list(features)
    fill = {r["feature"]: r["fill_value"] for r in fills.collect()}
    filled = train.select(*[v.alias(k) for k, v in fill_columns(features, fill).items()])
    wide = filled.agg(*[x for f in features for x in (F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s"))])
    rows = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__m").alias("mean"),
                 F.when(F.col(f"{f}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{f}__s")).alias("scale"))
        for f in features
    ]))
    return wide.select(rows)


class Preprocessor:
    """Median fill then standard scaling of numeric features, fitted on training rows.

    The fitted tables hold one row per feature, so they are read once into the
    driver and applied as constant expressions in a narrow projection.
    """

    def __init__(self, fills: DataFrame, scaling: DataFrame, features: Sequence[str] = FOREST_FEATURES):
        self.features = list(features)
        self.fills_table = fills
        self.scaling_table = scaling
        self.fill = {r["feature"]: r["fill_value"] for r in fills.collect()}
        self.scale = {r["feature"]: (r["mean"], r["scale"]) for r in scaling.collect()}

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str] = FOREST_FEATURES) -> "Preprocessor":
        fills = fit_imputer(train, features)
        return cls(fills, fit_scaler(train, fills, features), features)

    def filled(self) -> dict[str, F.Column]:
        return fill_columns(self.features, self.fill)

    def scaled(self) -> dict[str, F.Column]:
        out = {}
        for f, expr in self.filled().items():
            mean, scale = self.scale[f]
            out[f] = (expr - F.lit(mean)) / F.lit(scale)
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "num__") -> DataFrame:
        """``keep`` columns plus every feature, filled and scaled, named ``prefix + feature``."""
        return df.select(*keep, *[v.alias(prefix + k) for k, v in self.scaled().items()])

    def long(self, df: DataFrame, keys: Sequence[str], prefix: str = "num__") -> DataFrame:
        """One row per input row and feature: ``feature`` (prefixed), ``position`` and scaled ``value``."""
        items = F.array(*[
            F.struct(F.lit(prefix + f).alias("feature"), F.lit(i).alias("position"), v.alias("value"))
            for i, (f, v) in enumerate(self.scaled().items())
        ])
        return df.select(*keys, F.inline(items))


def index_categories(panel: DataFrame, cols: Sequence[str] = ("geo_cluster", "year", "month"), split: str = "split",
                     train: str = "train") -> DataFrame:
    """Category dictionaries: each column's decimal texts seen in training rows, sorted as
    strings, get indexes 0, 1, ...; a text seen only outside training gets the count of
    training categories. One row per column and distinct text."""
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        seen = panel.select(text.alias("value"), (F.col(split) == F.lit(train)).alias("is_train")).where(
            F.col("value").isNotNull()
        ).groupBy("value").agg(F.max("is_train").alias("seen_in_train"))
        trained = seen.where("seen_in_train").agg(F.sort_array(F.collect_list("value")).alias("vs"))
        dictionary = trained.select(F.posexplode("vs").alias("index", "value"))
        n_train = trained.select(F.size("vs").alias("n_train"))
        parts.append(
            seen.join(dictionary, "value", "left").crossJoin(F.broadcast(n_train)).select(
                F.lit(c).alias("column_name"), "value",
                F.coalesce(F.col("index"), F.col("n_train")).cast("int").alias("index"), "seen_in_train",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_hot_categories(panel: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("geo_cluster", "year", "month"),
                       split: str = "split", train: str = "train") -> DataFrame:
    """Indicators of each column's training categories but the first: one row per panel row and indicator.

    Categories are decimal texts in string order. A row whose category is the first, null or
    unknown in training has only zeros for that column.
    """
    rows = panel.select(*keys, *[F.col(c).cast("string").alias(f"__{c}") for c in cols])
    known = panel.where(F.col(split) == train).agg(
        *[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(f"__all_{c}") for c in cols])

    def indicators(c: str) -> Column:
        return F.transform(F.slice(f"__all_{c}", 2, F.size(f"__all_{c}")), lambda v: F.struct(
            F.concat(F.lit(f"cat__{c}_"), v).alias("feature"),
            F.coalesce((F.col(f"__{c}") == v).cast("double"), F.lit(0.0)).alias("value")))

    return rows.crossJoin(F.broadcast(known)).select(*keys, F.inline(F.concat(*map(indicators, cols))))
