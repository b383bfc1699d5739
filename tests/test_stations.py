"""Stations made up for the test: what can be repaired is, and the rest says why not."""

from __future__ import annotations

from pyspark.sql import functions as F

from railyard.operators.stations import LINK_TYPES, repair_stations
from railyard.plans import store
from railyard.sources.schemas import GARE, LOCALISATION
from railyard.sources.tables import read_table


def test_repairs_and_reasons(spark):
    cities = [("FR", "France", "Orléans"), ("FR", "France", "ORLÉANS "), ("DE", "Deutschland", "Großhain"), ("fr", "France", "Tours")]
    rows = [("a", "fr", "Regionale ", "orléans"), ("b", "FR", "nationale", "Orleans"), ("c", "de", "INTERNATIONALE", " GROSSHAIN"),
            ("d", "FR", "intl", "Tours"), ("e", "FR", "régionale", "Orléans")]
    gare = spark.createDataFrame([(i, "n", c, t, v, None, None) for i, c, t, v in rows], GARE)
    localisation = spark.createDataFrame(cities, LOCALISATION)
    found = repair_stations(gare, localisation)
    assert {r["id_gare"]: (r["code_pays"], r["type_liaison"], r["ville"], r["reasons"]) for r in found.collect()} == {
        "a": ("FR", "régionale", "ORLÉANS ", []), "b": ("FR", "nationale", "Orleans", ["city_fk"]), "c": ("DE", "internationale", "Großhain", []),
        "d": ("FR", "intl", "Tours", ["type_liaison", "city_fk"]), "e": ("FR", "régionale", "ORLÉANS ", [])}
    good = found.where(F.size("reasons") == 0).drop("reasons")
    assert sorted(map(repr, repair_stations(good, localisation).drop("reasons").collect())) == sorted(map(repr, good.collect()))


def test_repaired_table_meets_the_constraints(spark, tiny):
    repaired = store.repair_stations(spark, tiny)
    cities = read_table(spark, tiny, "localisation").select("code_pays", "ville")
    assert repaired.count() > 0
    assert repaired.join(cities, ["code_pays", "ville"], "left_anti").count() == 0
    assert repaired.where(~F.col("type_liaison").isin(LINK_TYPES)).count() == 0
