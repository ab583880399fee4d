"""Stored tables: empty facts, corrected deliveries, unreadable tables and exported text. All rows are made up."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerocase.functions import columns
from aerocase.sources import sinks
from aerocase.sources.versions import Change, Tables

DAY = datetime.date(2020, 1, 2)


def test_empty_fact_table_keeps_its_columns(spark, tmp_path):
    path = str(tmp_path / "flight")
    sinks.replace_table(spark.createDataFrame([], sinks.FACT_SCHEMAS["flight"]), path, ["load_batch", "month"])
    assert set(sinks.read_table(spark, path).columns) == set(sinks.FACT_SCHEMAS["flight"].names)


def test_corrected_batch_replaces_all_its_months(spark, tmp_path):
    path = str(tmp_path / "case_record")
    rows = lambda *months: spark.createDataFrame([(i, DAY, m, "x") for i, m in enumerate(months)], "record_id long, date date, month int, load_batch string")
    sinks.replace_batch(rows(1, 2, 2), path, "A 1.csv", ["month"])
    sinks.replace_batch(rows(5), path, "B/2.csv", ["month"])
    sinks.replace_batch(rows(2), path, "A 1.csv", ["month"])
    assert sorted((r["load_batch"], r["month"]) for r in sinks.read_table(spark, path).collect()) == [("A 1.csv", 2), ("B/2.csv", 5)]


NAMES = ["FLIGHTS (1).csv", "FLUGE_Ü.csv", "a,b%20c.csv", "x=1.csv", "2020", "1e5", "quote\"'.csv", "back\\slash.csv"]


def test_a_load_is_replaced_whatever_its_name(spark, tmp_path):
    path = str(tmp_path / "flight")
    all_rows = spark.createDataFrame([(i, 1, n) for i, n in enumerate(NAMES)], "flight_id long, month int, load_batch string")
    sinks.replace_table(all_rows, path, ["load_batch", "month"])
    for i, name in enumerate(NAMES):
        sinks.replace_batch(spark.createDataFrame([(100 + i, 2)], "flight_id long, month int"), path, name, ["month"])
        stored = {r["load_batch"]: (r["flight_id"], r["month"]) for r in sinks.read_table(spark, path).collect()}
        assert stored == {n: (100 + k, 2) if k <= i else (k, 1) for k, n in enumerate(NAMES)}


def test_a_stopped_write_leaves_the_old_tables(spark, tmp_path):
    location = str(tmp_path)
    old, new = (spark.createDataFrame([(x,)], "value string") for x in ("old", "new"))
    change = Change(spark, location)
    change.replace("a", old)
    change.replace("b", old)
    assert change.publish() == 0
    values = lambda version=None: [Tables(spark, location, version).read(t).first()[0] for t in "ab"]
    broken = new.select(F.when(F.lit(True), F.raise_error(F.lit("stopped"))).cast("string").alias("value"))
    change = Change(spark, location)
    change.replace("a", new)
    with pytest.raises(Exception, match="stopped"):
        change.replace("b", broken)
    assert values() == ["old", "old"]
    change.replace("b", new)
    assert values() == ["old", "old"] and change.publish() == 1 and values() == ["new", "new"]
    back = Change(spark, location)
    back.restore(0)
    assert back.publish() == 2
    assert values() == values(0) == ["old", "old"] and values(1) == ["new", "new"]
    with pytest.raises(ValueError, match="no version 7"):
        Change(spark, location).restore(7)


def test_files_follow_the_size_of_the_data(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 40).select("id", (F.col("id") % 3).cast("int").alias("month"), F.lit("x").alias("load_batch"))
    sinks.replace_table(rows, str(tmp_path / "flight"), ["load_batch", "month"])
    assert len(list(tmp_path.glob("flight/run=*/load_batch=x/month=*/*.parquet"))) == 3


def test_only_a_missing_path_is_no_table(spark, tmp_path):
    assert sinks.existing_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "county").mkdir()
    with pytest.raises(AnalysisException):
        sinks.existing_table(spark, str(tmp_path / "county"))


def test_export_keeps_blanks_and_numbers_end_at_the_text(spark, tmp_path):
    df = spark.createDataFrame([(" Pad Air ",)], "name string")
    sinks.export_csv(df, str(tmp_path / "csv"))
    assert next((tmp_path / "csv").glob("part-*")).read_text() == "name\n Pad Air \n"
    numbers = spark.createDataFrame([("12",), ("12\n",), ("-1.5",)], "n string").select(columns.is_number("n")).collect()
    assert [r[0] for r in numbers] == [True, False, True]
