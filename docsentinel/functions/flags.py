"""Parsing of free-text flags and dates from the truth exports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from docsentinel.functions.ids import strip_ws

# Flag texts read as true and as false, after trimming and lower-casing.
TRUE_TEXTS = ("t", "true", "y", "yes", "1")
FALSE_TEXTS = ("f", "false", "n", "no", "0")

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_fraud_flag(value) -> Column:
    """Free-text fraud flag as 1, 0 or null (unrecognised, empty or null text)."""
    c = F.col(value) if isinstance(value, str) else value
    norm = F.lower(strip_ws(c))
    return (F.when(norm.isin(*TRUE_TEXTS), F.lit(1))
            .when(norm.isin(*FALSE_TEXTS), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def birth_year(value, fmt: str = "yyyy-MM-dd") -> Column:
    """Year of a birthday written exactly as ``yyyy-MM-dd`` and forming a real date.

    Other spellings (``dd/MM/yyyy``, single-digit parts, a trailing time,
    surrounding space) and impossible dates give null rather than an error.
    """
    c = F.col(value) if isinstance(value, str) else value
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.year(parsed)).cast("int")
