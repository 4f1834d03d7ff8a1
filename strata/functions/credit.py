"""Prorated service credit: a monthly charge scaled by the days remaining."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def calculate_credit(monthly_charge: Column, days_remaining: Column) -> Column:
    """monthly_charge × days_remaining / 30.0; NULL if either input is NULL."""
    return monthly_charge.cast("double") * (days_remaining.cast("double") / F.lit(30.0))


def register_calculate_credit(spark: SparkSession) -> None:
    """Register ``calculate_credit`` as a SQL function (a SQL macro, no Python).

    Being a SQL-bodied function it is inlined into the plan and stays inside
    whole-stage code generation.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION calculate_credit("
        "monthly_charge DOUBLE, days_remaining INT) RETURNS DOUBLE "
        "RETURN monthly_charge * (days_remaining / 30.0)")
