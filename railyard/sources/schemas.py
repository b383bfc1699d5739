"""Declared schemas of the stored tables.

Table and column names are the data contract of the rail store and keep their French
names. Columns are listed in their declared order; the first column is the key.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, TS_NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()
CO2 = T.DecimalType(10, 2)
COORD = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Rail store. The third item says whether the column is optional.
TRAJET = _schema(
    ("id_trajet", S, False), ("id_service", S, False), ("id_trajet_source", S, True),
    ("heure_depart", S, False), ("heure_arrivee", S, False), ("duree_minutes", I, False),
    ("id_ligne", S, True), ("emission_co2_kg", CO2, True), ("id_gare_depart", S, True),
    ("id_gare_arrivee", S, True), ("id_operateur", S, True),
)
GARE = _schema(
    ("id_gare", S, False), ("nom_officiel", S, False), ("code_pays", S, False),
    ("type_liaison", S, False), ("ville", S, False), ("latitude", COORD, True),
    ("longitude", COORD, True),
)
LOCALISATION = _schema(("code_pays", S, False), ("nom_pays", S, False), ("ville", S, False))
OPERATEUR = _schema(("id_operateur", S, False), ("nom", S, False))
LIGNE = _schema(("id_ligne", S, False), ("nom_ligne", S, False))
HISTORIQUE_IMPORT = _schema(
    ("id_import", L, False), ("date_import", TS_NTZ, False), ("nb_lignes_importees", I, False),
    ("statut", S, False), ("message", S, True),
)
MODEL_ARTIFACT = _schema(
    ("id_model", L, False), ("created_at", TS, False), ("model_name", S, False),
    ("sklearn_version", S, True), ("trained_on_import_date", TS_NTZ, True),
    ("n_rows_train", I, True), ("metrics", S, True), ("model_uri", S, False),
    ("is_active", B, False),
)

RAIL_TABLES = {
    "trajet": TRAJET,
    "gare": GARE,
    "localisation": LOCALISATION,
    "operateur": OPERATEUR,
    "ligne": LIGNE,
    "historique_import": HISTORIQUE_IMPORT,
    "model_artifact": MODEL_ARTIFACT,
}

# Flight data and the prediction service's records.
AIRPORTS = _schema(
    ("keyword", S, False), ("countryCode", S, True), ("subType", S, False),
    ("iataCode", S, False), ("name", S, True), ("rank", I, False),
)
OFFERS = _schema(
    ("fetch_id", L, False), ("origin", S, False), ("destination", S, False), ("date", DATE, False),
    ("rank", I, False), ("fetched_at", TS, False), ("offer", S, False),
)
SUBSTITUTION_FEATURES = _schema(
    ("id_trajet", S, False), ("duree_minutes", D, True), ("heure_decimale", D, True),
    ("is_nuit", I, True), ("is_transfrontalier", I, True), ("code_pays_dep", S, True),
    ("code_pays_arr", S, True), ("classe_substitution", S, True), ("split_classif", S, False),
)
PREDICT_REQUESTS = _schema(
    ("request_id", L, False), ("sent_at", TS, False), ("received_at", TS, False), ("payload", S, False),
)
PREDICTION_LOG = _schema(("ingested_at", TS, False), ("value", S, False))

OTHER_TABLES = {
    "airports": AIRPORTS,
    "offers": OFFERS,
    "substitution_features": SUBSTITUTION_FEATURES,
    "predict_requests": PREDICT_REQUESTS,
    "prediction_log": PREDICTION_LOG,
}

# The six observation features the classifier uses, in model order.
NUMERIC_FEATURES = ["duree_minutes", "heure_decimale", "is_nuit", "is_transfrontalier"]
CATEGORICAL_FEATURES = ["code_pays_dep", "code_pays_arr"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
OBSERVATION = _schema(
    ("duree_minutes", D, True), ("heure_decimale", D, True), ("is_nuit", I, True),
    ("is_transfrontalier", I, True), ("code_pays_dep", S, True), ("code_pays_arr", S, True),
)

# The three substitution classes, in class-index order.
CLASSES = ["non_pertinent", "substitution_difficile", "substitution_possible"]
