"""Cleaning expressions over small rows built here, odd values included."""

import datetime as dt
import re

from pyspark.sql import functions as F

from aerocase.functions import columns as C
from aerocase.plans import load
from aerocase.sources.raw import read_flight_records
from aerocase.sources.schemas import FLIGHT_RECORD_SCHEMA


def test_numbers_round_half_up_and_validate(spark):
    values = ["1.00", "0.00", "12.50", "12.49", "-2.5", "7", "", None, "12a", "1e3", "n/a", " 3", "+4.5", "9999999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", C.blank_or_number("v").alias("ok"), C.blank_to_zero_int("v").alias("z"), C.nonzero_flag("v").alias("f")
    ).collect()
    got = {r.v: (r.ok, r.z, r.f) for r in rows}
    assert got["1.00"] == (True, 1, True)
    assert got["0.00"] == (True, 0, False)
    assert got["12.50"][1] == 13 and got["12.49"][1] == 12
    assert got["-2.5"][1] == -3
    assert got["+4.5"][1] == 5
    assert got[""] == (True, 0, None)
    assert got[None] == (True, 0, None)
    for bad in ["12a", "1e3", "n/a", " 3"]:
        assert got[bad][0] is False
    assert got["9999999999999999999999"][1] is None


def test_days_must_be_real(spark):
    values = ["2020-02-29", "2020/03/01", "2020-02-30", "2020-13-01", "n/a", None, "2020-2-3", "04/15/2020", "2020-03/01"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.a, r.b) for r in df.select("v", C.parse_day("v").alias("a"), C.parse_day("v", False).alias("b")).collect()}
    assert got["2020-02-29"] == (dt.date(2020, 2, 29), dt.date(2020, 2, 29))
    assert got["2020/03/01"] == (dt.date(2020, 3, 1), None)
    for bad in ["2020-02-30", "2020-13-01", "n/a", None, "2020-2-3", "04/15/2020", "2020-03/01"]:
        assert got[bad] == (None, None)


def test_flag_and_blanks(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("",), (None,), ("N",)], "v string")
    assert [r[0] for r in df.select(C.flag_is_y("v")).collect()] == [True, False, False, False, False]
    assert [r[0] for r in df.select(C.blank_to_empty("v")).collect()] == ["Y", "y", "", "", "N"]


def test_match_key_ignores_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("São Tomé", "sao tome"), ("Köln", "KOLN"), ("Lake ", "Lake"), ("1H", " 1H")], "a string, b string")
    got = [r[0] for r in df.select(C.match_key("a") == C.match_key("b")).collect()]
    assert got == [True, True, False, False]


def test_first_failing_names_the_first(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (1, 0)], "a int, b int")
    expr = C.first_failing([("a", F.col("a") == 1), ("b", F.col("b") == 1)])
    assert [r[0] for r in df.select(expr).collect()] == [None, "a", "a", "b"]


def test_quarantine_stays_small_enough_to_compile(spark, tmp_path, capsys):
    path = str(tmp_path / "flights")
    spark.createDataFrame([], FLIGHT_RECORD_SCHEMA).write.parquet(path)
    load.quarantine_flights(read_flight_records(spark, path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods beyond 8,000 bytes.
    assert sizes and max(sizes) <= 8000


def test_long_fractions_round_by_their_first_digit(spark):
    texts = ["2.49999999999999999999", "-2.5", "2147483647.4", "2147483647.5", "00000000001.5", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(C.round_half_up_int("t", checked=True)).collect()] == [2, -3, 2147483647, None, 2, None]
