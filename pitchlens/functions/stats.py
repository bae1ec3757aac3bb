"""Numeric helpers shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Round a double to 2 decimals as ``round(x * 100) / 100`` (halves away from zero)."""
    return F.round(col * 100.0) / 100.0


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percentiles(col: Column, ps: tuple[float, ...], frequency: Column | None = None) -> Column:
    """Exact percentiles (linear interpolation at index p*(n-1)) as an array<double>.

    With ``frequency`` each value counts that many times, which lets merged
    partial aggregates give the same answer as the raw rows.
    """
    arr = F.array(*[F.lit(float(p)) for p in ps])
    if frequency is None:
        return F.percentile(col, arr)
    return F.percentile(col, arr, frequency)
