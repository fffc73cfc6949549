"""Declared schemas of the input tables; no reader infers types."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """Nullable struct from ``name TYPE, ...`` text, without needing a session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()], True))
    return T.StructType(fields)


# One published sale line of a yearly extract.
MUTATIONS = _schema(
    "row_id BIGINT, id_mutation STRING, date_mutation DATE, numero_disposition INT, "
    "nature_mutation STRING, valeur_fonciere DOUBLE, adresse_numero INT, adresse_suffixe STRING, "
    "adresse_nom_voie STRING, adresse_code_voie STRING, code_postal INT, code_commune STRING, "
    "nom_commune STRING, id_parcelle STRING, nombre_lots INT, lot1_surface_carrez DOUBLE, "
    "code_type_local INT, type_local STRING, surface_reelle_bati DOUBLE, "
    "nombre_pieces_principales INT, surface_terrain DOUBLE, longitude DOUBLE, latitude DOUBLE, "
    "extract_year INT, loaded_at TIMESTAMP"
)

# The eleven sale columns the cleaning job reads, in order.
SALE_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_nom_voie",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

# Columns that identify a republished line: all but the line id and the publication fields.
LINE_IDENTITY = tuple(f.name for f in MUTATIONS.fields if f.name not in ("row_id", "extract_year", "loaded_at"))

# One transit station row per station and line.
STATIONS = _schema(
    "station_row_id BIGINT, id_line STRING, libelle_line STRING, libelle_station STRING, "
    "commune_nom STRING, commune_code_insee INT, longitude DOUBLE, latitude DOUBLE"
)

MODEL_CATALOG = _schema(
    "model_id BIGINT, model_name STRING, version INT, model_kind STRING, criterion STRING, "
    "n_trees INT, max_depth INT, min_samples_split INT, learning_rate DOUBLE, "
    "trained_at TIMESTAMP, artifact_path STRING, artifact_status STRING"
)

FOREST_NODES = _schema(
    "node_uid BIGINT, model_id BIGINT, tree INT, node INT, left_child INT, right_child INT, "
    "feature STRING, threshold DOUBLE, value DOUBLE, n_samples BIGINT"
)

SCORED_PANELS = _schema(
    "score_id BIGINT, model_id BIGINT, split STRING, code_postal INT, year INT, month INT, "
    "actual_price_m2 DOUBLE, predicted_price_m2 DOUBLE, transaction_count INT, scored_at TIMESTAMP"
)

TABLE_SCHEMAS = {
    "mutations": MUTATIONS,
    "stations": STATIONS,
    "model_catalog": MODEL_CATALOG,
    "forest_nodes": FOREST_NODES,
    "scored_panels": SCORED_PANELS,
}
