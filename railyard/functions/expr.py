"""Shared column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

NIGHT_CUTOFF = "18:00:00"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Round half to even on the double ``x * 10^places`` (Python's ``round``).

    Spark's ``round`` is half-up and ``bround`` works on the decimal value; ``rint`` on the
    scaled double matches Python's ``round`` on the stored binary value.
    """
    x = col_(c).cast("double")
    if places == 0:
        return F.rint(x)
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_to_long(c: str | Column) -> Column:
    """Round half to even to an integer, as a long."""
    return F.rint(col_(c).cast("double")).cast("long")


def day_night(heure_depart: str | Column = "heure_depart", cutoff: str = NIGHT_CUTOFF) -> Column:
    """'jour' when the departure time of day is before ``cutoff`` as text, else 'nuit'.

    Times are zero-padded HH:mm:ss, so text order is time order and night only runs from
    the cutoff to midnight: a 02:00 departure is a day departure.
    """
    return F.when(col_(heure_depart) < F.lit(cutoff), F.lit("jour")).otherwise(F.lit("nuit"))


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of a decimal column, as a double; 0 when there is no value."""
    return F.coalesce(F.sum(col_(c)).cast("double"), F.lit(0.0))


def exact_mean(c: str | Column) -> Column:
    """Exact decimal sum divided by the non-null count, as a double; 0 when none.

    ``avg`` of a decimal keeps only a few fraction digits and double sums depend on row
    order, so the sum stays decimal until the division.
    """
    return F.coalesce(F.sum(col_(c)).cast("double") / F.count(col_(c)), F.lit(0.0))


def like_pattern(search: str) -> str:
    """A substring pattern for ``ilike``: '%' and '_' stay wildcards, '\\%' a literal.

    A backslash before an ordinary character (or at the end) is dropped; a backslash
    before '%', '_' or another backslash escapes it.
    """
    out = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            if i + 1 < len(search) and search[i + 1] in "%_\\":
                out.append(search[i:i + 2])
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(columns: list[str | Column], search: str | None) -> Column | None:
    """Rows where any column contains ``search``, ignoring letter case; None when unset."""
    if search is None or search == "":
        return None
    pattern = like_pattern(search)
    cond = None
    for c in columns:
        # A null field never matches.
        term = F.coalesce(col_(c).ilike(pattern), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def iso_utc(ts: str | Column) -> Column:
    """Render a wall-clock UTC timestamp as ISO-8601 with 'Z'.

    Six fraction digits appear only when the microseconds are non-zero.
    """
    c = col_(ts)
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(micros == F.lit("000000"), F.lit("")).otherwise(F.concat(F.lit("."), micros)),
            F.lit("Z"),
        )
    )


def parse_instant_utc(text: str) -> datetime:
    """Parse ISO-8601 text; an offset converts it to UTC. Returns a naive UTC datetime."""
    value = text.strip()
    if value.endswith("Z") or value.endswith("z"):
        value = value[:-1] + "+00:00"
    dt = datetime.fromisoformat(value)
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def nonempty(value: str | None) -> bool:
    return value is not None and value != ""
