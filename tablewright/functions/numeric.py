"""Numeric expressions with floor semantics and NULL for domain errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b; NULL when b is 0."""
    return F.floor(F.try_divide(a, b))


def floor_mod(a: Column, b: Column) -> Column:
    """a mod b with the sign of the divisor; NULL when b is 0."""
    return F.when(b != 0, a - b * F.floor(a / b))


def safe_ln(x: Column) -> Column:
    """Natural log, NULL when x is not positive."""
    return F.when(x > 0, F.ln(x))


def safe_sqrt(x: Column) -> Column:
    """Square root, NULL when x is negative."""
    return F.when(x >= 0, F.sqrt(x))


def round_half_away(x: Column, places: int) -> Column:
    """Round the binary value of a double half away from zero.

    Spark's ``round`` rounds the shortest decimal text of a double, so
    77032.5 * 0.97 (stored as 74721.52499999...) would become 74721.53; scaling
    first rounds the value actually stored.
    """
    scale = 10.0 ** places
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
