"""Exact money and energy arithmetic.

Doubles are summed in a fixed decimal type so totals do not depend on the
order in which partitions are combined, and rounding is half away from zero
(Spark's decimal ``round``), as reports expect. Results go back to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six decimals holds every landed measure exactly (kWh to three places, money
# to two) and values up to 10^16; a larger one counts as missing instead of failing the job.
MEASURE_TYPE = "decimal(22,6)"
# Rates carry up to eight decimals; their product with a total of two decimals stays exact.
RATE_TYPE = "decimal(14,8)"
TOTAL_TYPE = "decimal(20,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column, decimal_type: str = MEASURE_TYPE) -> Column:
    """A double measure as an exact decimal."""
    return _col(c).try_cast(decimal_type)


def round_to(c: Column, places: int) -> Column:
    """Round half away from zero on the exact value, then return a double."""
    return F.round(c, places).cast("double")


def round2(c: Column) -> Column:
    return round_to(c, 2)


def exact_sum(c: str | Column) -> Column:
    return F.sum(exact(c))


def exact_avg(c: str | Column) -> Column:
    return F.avg(exact(c))


def sum_nan_aware(c: str | Column) -> Column:
    """Exact sum as a double; NaN when any value is NaN (as a DOUBLE sum would be)."""
    col = _col(c)
    return F.when(F.count_if(F.isnan(col)) > 0, F.lit(float("nan"))).otherwise(exact_sum(F.nanvl(col, F.lit(None))).cast("double"))


def round2_sum_nan_aware(c: str | Column) -> Column:
    """Exact sum rounded to two places; NaN when any value is NaN (as a DOUBLE sum would be)."""
    col = _col(c)
    return F.when(F.count_if(F.isnan(col)) > 0, F.lit(float("nan"))).otherwise(
        round2(F.sum(F.when(~F.isnan(col), exact(col)))))
