"""Result files: the five fact reports as CSV, and the nine analyses as tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.plans import analyses
from aerocase.plans.warehouse import Warehouse
from aerocase.sources.sinks import export_csv, in_one_file

# Header line of each exported report, as the analysis script's result files name them.
REPORT_HEADERS = {
    "airline_ranking": ["Name", "number_of_flights"],
    "airport_ranking": ["Code", "Name", "number_of_flights_departing"],
    "average_airtime": ["average_airtime"],
    "flights_per_day": ["date", "flights_per_day"],
    "total_miles": ["total_miles"],
}

NINE_ANALYSES = [
    "cumulative_cases_by_state",
    "new_cases_by_state",
    "flights_by_state",
    "flights_vs_new_cases",
    "airline_ranking",
    "airport_ranking",
    "average_airtime",
    "flights_per_day",
    "total_miles",
]


def export_report_csv(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Write each fact report as one CSV file (header first, rows in report order).

    Returns (report, header, data_rows), data_rows counted by reading each file back.
    """
    rows = []
    for name, header in REPORT_HEADERS.items():
        report = getattr(analyses, name)(wh)
        path = os.path.join(folder, name)
        export_csv(report, path, header)
        back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        rows.append((name, ",".join(header), back.count()))
    return spark.createDataFrame(rows, "report string, header string, data_rows bigint")


def run_analyses(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Write each of the nine analyses as a Parquet table named after it; one row per analysis.

    The results are report-sized (at most one row per state and day), so each
    is written by one task in its row order, and reading the table back
    returns the rows in that order.
    """
    counts = []
    for name in NINE_ANALYSES:
        result = getattr(analyses, name)(wh)
        path = os.path.join(folder, name)
        in_one_file(result).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
