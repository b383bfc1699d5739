"""Repair of station rows whose link type, country code or city breaks the store's constraints."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.joins import fixed_dimension
from railyard.sources.schemas import GARE

LINK_TYPES = ["nationale", "internationale", "régionale"]


def folded(text: str, accents: bool = True) -> str:
    """The text without outer spaces and differences of letter case and Unicode form; 'ß' is 'ss'."""
    plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text.strip()).casefold())
    return plain if accents else "".join(c for c in plain if not unicodedata.combining(c))


@F.pandas_udf(T.StringType())
def city_key(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


@F.pandas_udf(T.StringType())
def link_type(names: pd.Series) -> pd.Series:
    """The declared link type that a text spells, accents aside; null for any other text."""
    known = {folded(t, accents=False): t for t in LINK_TYPES}
    return names.map(lambda name: known.get(folded(name, accents=False)), na_action="ignore")


def repair_stations(gare: DataFrame, localisation: DataFrame) -> DataFrame:
    """Every station with repaired values, and the ``reasons`` why it cannot be repaired, if any.

    Of several spellings of a city in the store the smallest stands for all. A station that cannot
    be repaired keeps its stored values.
    """
    cities = localisation.select(F.col("code_pays").alias("_country"), "ville", city_key("ville").alias("_city")).groupBy(
        "_country", "_city").agg(F.min("ville").alias("_ville"))
    rows = gare.select("*", F.upper("code_pays").alias("_code"), city_key("ville").alias("_key"), link_type("type_liaison").alias("_type"))
    found = rows.join(fixed_dimension(cities), (F.col("_code") == F.col("_country")) & (F.col("_key") == F.col("_city")), "left")
    reasons = F.array_compact(F.array(F.when(F.col("_type").isNull(), F.lit("type_liaison")), F.when(F.col("_ville").isNull(), F.lit("city_fk"))))
    repaired = {"code_pays": "_code", "type_liaison": "_type", "ville": "_ville"}
    usable = F.size("reasons") == 0
    return found.withColumn("reasons", reasons).select(
        *[F.when(usable, F.col(repaired[c])).otherwise(F.col(c)).alias(c) if c in repaired else F.col(c) for c in GARE.names], "reasons")
