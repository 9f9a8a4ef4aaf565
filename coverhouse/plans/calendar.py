"""The date dimension: one row per day, covering full years around each run date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverhouse.functions.dates import calendar_attributes, day_key
from coverhouse.session import create_literal_df
from coverhouse.storage.table import TableSpec, Warehouse

HORIZON = timedelta(days=1825)

CALENDAR = TableSpec(
    "dim_time",
    {
        "time_key": "int",
        "date_actual": "date",
        "day_of_week": "int",
        "day_name": "string",
        "day_of_month": "int",
        "day_of_year": "int",
        "week_of_year": "int",
        "month_actual": "int",
        "month_name": "string",
        "quarter_actual": "int",
        "year_actual": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "holiday_name": "string",
        "fiscal_year": "int",
        "added_on": "date",
    },
    partition_by="added_on",
    rebalance=True,
)


def horizon_years(run_date: date) -> range:
    return range((run_date - HORIZON).year, (run_date + HORIZON).year + 1)


def build_date_dimension(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Build one row per day in `years`. The key is yyyyMMdd, so it never depends on load order."""
    dates_df = create_literal_df(
        spark, [(year,) for year in years], "year int"
    ).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_actual"
    )
    return dates_df.withColumns(
        {"time_key": day_key("date_actual"), **calendar_attributes("date_actual")}
    )


def extend_calendar(warehouse: Warehouse, run_date: date) -> None:
    """Append any years within the run date's horizon that are not stored yet."""
    table = warehouse.table(CALENDAR)
    stored_years = table.notes().get("years", [])
    if missing_years := [
        year for year in horizon_years(run_date) if year not in stored_years
    ]:
        dates_df = build_date_dimension(warehouse.spark, missing_years).withColumn(
            "added_on", lit(run_date)
        )
        table.append(dates_df, {"years": sorted(stored_years + missing_years)})
