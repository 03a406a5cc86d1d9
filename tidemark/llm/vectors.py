"""Helpers for columns of vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))
