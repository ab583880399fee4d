"""Stand-in flights and case counts derived from the shared order tables.

When no real flight or case data is at hand, the order tables give a
workload of the same shape: each line item is a flight from its supplier's
nation, and each customer order is a reported case in the customer's nation
and market segment. The flagship report then runs over these stand-ins.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocase.operators.joins import sized_broadcast
from aerocase.operators.keys import number_rows
from aerocase.operators.series import daily_delta


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _padded(key: Column, width: int) -> Column:
    text = key.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def standin_lookup_dims(region: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """(dim, id, code, name): airlines from regions, airports from suppliers, states from nations.

    Ids number each dimension's rows from 1 in ascending code order.
    """
    parts = {
        "airline": region.where(F.col("r_regionkey").isNotNull()).select(
            F.concat(F.lit("C"), F.col("r_regionkey").cast("string")).alias("code"), F.col("r_name").alias("name")
        ),
        "airport": supplier.where(F.col("s_suppkey").isNotNull()).select(
            F.concat(F.lit("A"), _padded(F.col("s_suppkey"), 4)).alias("code"), F.col("s_name").alias("name")
        ),
        "state": nation.where(F.col("n_nationkey").isNotNull()).select(
            F.concat(F.lit("S"), _padded(F.col("n_nationkey"), 2)).alias("code"), F.col("n_name").alias("name")
        ),
    }
    out = None
    for dim, df in parts.items():
        numbered = number_rows(df, [F.col("code")], "id").select(F.lit(dim).alias("dim"), "id", "code", "name")
        out = numbered if out is None else out.unionByName(numbered)
    return out


def standin_flights(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """(date, nation_key, name): one stand-in flight per qualifying line item.

    A line item qualifies when its ship date is set, its supplier and the
    supplier numbered ``l_partkey mod 10`` exist, the region ``l_partkey mod 5``
    exists, and both suppliers' nations exist. The origin is the nation of
    supplier ``l_suppkey``.
    """
    nations = nation.select(F.col("n_nationkey").alias("nation_key"), F.col("n_name").alias("name"))
    origin = supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("nation_key")).join(
        sized_broadcast(nations), "nation_key"
    )
    # Destinations are suppliers 0..9 and carriers regions 0..4: tiny, fixed-size sides.
    dest = (
        supplier.where(F.col("s_suppkey").between(0, 9))
        .join(nation.select(F.col("n_nationkey").alias("s_nationkey")), "s_nationkey", "left_semi")
        .select(F.col("s_suppkey").alias("_dest"))
    )
    carriers = region.select(F.col("r_regionkey").cast("bigint").alias("_carrier"))
    items = lineitem.where(F.col("l_shipdate").isNotNull()).select(
        F.to_date(F.col("l_shipdate")).alias("date"),
        "l_suppkey",
        (F.col("l_partkey") % 10).alias("_dest"),
        (F.col("l_partkey") % 5).alias("_carrier"),
    )
    items = items.join(F.broadcast(dest.distinct()), "_dest", "left_semi").join(
        F.broadcast(carriers.distinct()), "_carrier", "left_semi"
    )
    return items.join(sized_broadcast(origin), "l_suppkey").select("date", "nation_key", "name")


def standin_case_records(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """(date, nation_key, segment, cases): running order counts per nation and market segment.

    One record per order date, nation and segment with an order; ``cases``
    counts that nation and segment's orders dated on or before the date.
    """
    cust = customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("nation_key"), "c_mktsegment")
    cust = cust.join(sized_broadcast(nation.select(F.col("n_nationkey").alias("nation_key")).distinct()), "nation_key", "left_semi")
    o = orders.where(F.col("o_orderdate").isNotNull()).select("o_custkey", F.to_date("o_orderdate").alias("date"))
    daily = o.join(sized_broadcast(cust), "o_custkey").groupBy("nation_key", "c_mktsegment", "date").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("nation_key", "c_mktsegment").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "nation_key", F.col("c_mktsegment").alias("segment"), F.sum("n").over(w).alias("cases"))


def standin_flights_by_state(lineitem, supplier, nation, region) -> DataFrame:
    f = standin_flights(lineitem, supplier, nation, region)
    per = f.groupBy("date", "nation_key", "name").agg(F.count(F.lit(1)).alias("number_of_flights"))
    return per.orderBy("date", "nation_key").select("date", "name", "number_of_flights")


def standin_flights_vs_new_cases(lineitem, supplier, nation, region, orders, customer) -> DataFrame:
    f = standin_flights(lineitem, supplier, nation, region)
    per = f.groupBy("date", "nation_key", "name").agg(F.count(F.lit(1)).alias("number_of_flights"))
    totals = standin_case_records(orders, customer, nation).groupBy("date", "nation_key").agg(
        F.sum("cases").cast("bigint").alias("total")
    )
    new = daily_delta(totals, ["nation_key"], "date", "total", "new").select("date", "nation_key", "new")
    out = per.join(new, ["date", "nation_key"], "left")
    return out.orderBy("date", "nation_key").select(
        "date",
        F.col("name").alias("state"),
        "number_of_flights",
        F.coalesce(F.col("new"), F.lit(0)).cast("bigint").alias("number_of_new_cases"),
    )


def read_order_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ["lineitem", "supplier", "nation", "region", "orders", "customer"]
    return {n: _read(spark, folder, n) for n in names}
