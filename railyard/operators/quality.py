"""Constraint audit of the rail store.

The store declares keys, NOT NULL columns, length limits, a station-to-city foreign key
and value domains, but the files are not checked on write. The audit finds every row
that breaks a rule, all comparisons exact (case, blanks and Unicode form matter).

Duplicate keys are found with a grouped count (partially aggregated, so a hot key costs
one row per partition) joined back to the table, not with a window that would put every
copy of a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.joins import fixed_dimension
from railyard.sources.schemas import RAIL_TABLES
from railyard.sources.tables import RailTables

KEYS = {
    "trajet": ["id_trajet"],
    "gare": ["id_gare"],
    "localisation": ["code_pays", "ville"],
    "operateur": ["id_operateur"],
    "ligne": ["id_ligne"],
    "historique_import": ["id_import"],
    "model_artifact": ["id_model"],
}

# Declared text length limits, in characters.
LENGTH_LIMITS = {
    "nom_pays": 100, "id_trajet_source": 100, "ville": 150,
    "nom_officiel": 200, "nom": 200, "nom_ligne": 200,
    "statut": 20, "sklearn_version": 20, "model_name": 50, "type_liaison": 50,
}
ID_LENGTH = 255
COUNTRY_CODE_LENGTH = 2

LINK_TYPES = ["nationale", "internationale", "régionale"]
IMPORT_STATUSES = ["succès", "echec", "partiel"]

EXTRA_RULES = [
    ("operateur", "nom_unique"),
    ("gare", "city_fk"),
    ("gare", "type_liaison"),
    ("historique_import", "statut"),
    ("historique_import", "nb_non_negative"),
]


def rule_grid() -> list[tuple[str, str]]:
    """Every (table, rule) the audit reports, 26 in all."""
    grid = [(t, r) for t in RAIL_TABLES for r in ("pk", "not_null", "length")]
    return grid + EXTRA_RULES


def _length_violation(table: str):
    schema = RAIL_TABLES[table]
    conds = []
    for f in schema.fields:
        if f.dataType.simpleString() != "string":
            continue
        n = F.length(F.col(f.name))
        if f.name == "code_pays":
            conds.append(n != COUNTRY_CODE_LENGTH)
        elif f.name in LENGTH_LIMITS:
            conds.append(n > LENGTH_LIMITS[f.name])
        elif f.name.startswith("id_"):
            conds.append(n > ID_LENGTH)
    return _any(conds)


def _any(conds):
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out if out is not None else F.lit(False)


def _duplicated(df: DataFrame, key: list[str], flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: the row's key value occurs more than once."""
    dups = df.groupBy(*key).count().filter(F.col("count") > 1).select(
        *[F.col(k).alias(f"_dup_{k}") for k in key]
    ).withColumn(flag, F.lit(True))
    cond = None
    for k in key:
        c = df[k].eqNullSafe(dups[f"_dup_{k}"])
        cond = c if cond is None else (cond & c)
    out = df.join(dups, cond, "left")
    return out.drop(*[f"_dup_{k}" for k in key]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _flag_table(name: str, df: DataFrame, tables: RailTables) -> tuple[DataFrame, list[str]]:
    schema = RAIL_TABLES[name]
    cols = [f.name for f in schema.fields]
    flagged = _duplicated(df, KEYS[name], "_r_pk")
    required = [f.name for f in schema.fields if not f.nullable]
    flagged = flagged.withColumn("_r_not_null", _any([F.col(c).isNull() for c in required]))
    flagged = flagged.withColumn("_r_length", _length_violation(name))
    rules = ["pk", "not_null", "length"]
    if name == "operateur":
        flagged = _duplicated(flagged, ["nom"], "_r_nom_unique")
        rules.append("nom_unique")
    if name == "gare":
        loc = fixed_dimension(
            tables.localisation.select(F.col("code_pays").alias("_lc"), F.col("ville").alias("_lv")).distinct()
        ).withColumn("_has_city", F.lit(True))
        flagged = flagged.join(
            loc, (flagged["code_pays"] == loc["_lc"]) & (flagged["ville"] == loc["_lv"]), "left"
        ).withColumn("_r_city_fk", F.col("_has_city").isNull()).drop("_lc", "_lv", "_has_city")
        flagged = flagged.withColumn(
            "_r_type_liaison", F.coalesce(~F.col("type_liaison").isin(LINK_TYPES), F.lit(False))
        )
        rules += ["city_fk", "type_liaison"]
    if name == "historique_import":
        flagged = flagged.withColumn("_r_statut", F.coalesce(~F.col("statut").isin(IMPORT_STATUSES), F.lit(False)))
        flagged = flagged.withColumn("_r_nb_non_negative", F.coalesce(F.col("nb_lignes_importees") < 0, F.lit(False)))
        rules += ["statut", "nb_non_negative"]
    violations = flagged.select(
        F.lit(name).alias("table_name"),
        F.explode(F.array_compact(F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in rules]))).alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"),
    )
    return violations, rules


def quarantine_rows(tables: RailTables) -> DataFrame:
    """Every (table, rule, row) violation; a row breaking one rule counts once."""
    out = None
    for name, df in tables.items():
        v, _ = _flag_table(name, df, tables)
        out = v if out is None else out.unionByName(v)
    return out


def violation_counts(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Counts per (table, rule) over the fixed rule grid, zero counts included."""
    grid = spark.createDataFrame(rule_grid(), "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return (
        F.broadcast(grid)
        .join(counts, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
        .orderBy("table_name", "rule")
    )


# Timetable checks -----------------------------------------------------------------------

# Fields that make two trips the same timetable row apart from their id (and CO2).
REIMPORT_KEY = [
    "id_trajet_source", "id_service", "heure_depart", "heure_arrivee", "duree_minutes", "id_ligne",
    "id_gare_depart", "id_gare_arrivee", "id_operateur",
]
MINUTES_PER_DAY = 1440


def reimported_trips(trajet: DataFrame) -> DataFrame:
    """Trips stored more than once under different ids: same source id and fields.

    One row per member of such a group: the trip, the group's kept id (the smallest),
    the group size and whether the copies disagree on CO2. The group statistics are a
    partial aggregate joined back on the key, so a huge group is never gathered in one
    task; nulls in the key compare equal.
    """
    t = trajet.filter(F.col("id_trajet_source").isNotNull())
    groups = (
        t.groupBy(*REIMPORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("id_trajet").alias("kept_id"),
            (F.count_distinct("emission_co2_kg") + F.max(F.col("emission_co2_kg").isNull().cast("int"))
             - F.min(F.col("emission_co2_kg").isNull().cast("int"))).alias("_co2_values"),
        )
        .filter(F.col("n_copies") > 1)
    )
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in REIMPORT_KEY], "n_copies", "kept_id", "_co2_values")
    cond = None
    for k in REIMPORT_KEY:
        c = t[k].eqNullSafe(g[f"_g_{k}"])
        cond = c if cond is None else (cond & c)
    return t.join(g, cond, "inner").select(
        "id_trajet", "id_trajet_source", "kept_id", F.col("n_copies").cast("long"),
        (F.col("_co2_values") > 1).alias("co2_differs"),
    )


def _seconds(hms):
    parts = F.split(hms, ":")
    return (F.get(parts, 0).try_cast("int") * 3600 + F.get(parts, 1).try_cast("int") * 60
            + F.get(parts, 2).try_cast("int"))


def _clock(seconds):
    return F.format_string(
        "%02d:%02d:%02d", (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"), (seconds % 60).cast("int")
    )


def timetable_anomalies(trajet: DataFrame) -> DataFrame:
    """Trips whose duration is not positive or exceeds a day, or whose arrival time is
    not the departure time plus the duration (modulo one day); one row per such trip."""
    dur = F.col("duree_minutes")
    expected = _clock((_seconds(F.col("heure_depart")) + dur * 60) % 86400)
    plausible = (dur > 0) & (dur <= MINUTES_PER_DAY)
    reasons = F.array_compact(
        F.array(
            F.when(dur <= 0, F.lit("duration_not_positive")),
            F.when(dur > MINUTES_PER_DAY, F.lit("duration_over_day")),
            F.when(plausible & (expected != F.col("heure_arrivee")), F.lit("arrival_mismatch")),
        )
    )
    return trajet.select(
        "id_trajet", "heure_depart", "heure_arrivee", "duree_minutes",
        F.when(plausible, expected).alias("expected_arrivee"), reasons.alias("reasons"),
    ).filter(F.size("reasons") > 0)
