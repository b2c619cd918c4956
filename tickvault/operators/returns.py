"""What a purchase is worth when its dividends are reinvested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_return(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Follow one unit bought at each instrument's first bar.

    ``bars`` are ``figi, time, close_price`` with prices above 0; ``dividends``
    are ``figi, paid_at, amount``. A dividend after the first bar is reinvested at
    the first bar at or after its payment; until there is one it has no effect.
    Bars and dividends are put in one order of time, so each bar finds the
    dividends since the one before it as a difference of running sums, without a
    join on ranges. Daily bars keep the window of an instrument small.
    """
    none = lambda kind: F.lit(None).cast(kind)
    events = (bars.select("figi", "time", "close_price", F.lit(1).alias("is_bar"), F.lit(0).cast("decimal(20,10)").alias("amount"))
              .unionByName(dividends.select("figi", F.col("paid_at").alias("time"), none("decimal(20,9)").alias("close_price"),
                                            F.lit(0).alias("is_bar"), "amount")))
    order = Window.partitionBy("figi").orderBy("time", "is_bar")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("_sum", F.sum("amount").over(so_far)).where("is_bar = 1")
    by_time = Window.partitionBy("figi").orderBy("time")
    to_here = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = F.coalesce(F.col("_sum") - F.lag("_sum").over(by_time), F.lit(0)).cast("decimal(30,10)")
    grown = F.log1p(F.col("paid").cast("double") / F.col("close_price").cast("double"))
    return (priced.withColumn("paid", paid)
            .withColumn("units", F.exp(F.sum(grown).over(to_here)))      # a running product
            .withColumn("_first", F.first("close_price").over(to_here))
            .select("figi", "time", "close_price", "paid", "units",
                    (F.col("units") * F.col("close_price").cast("double") / F.col("_first").cast("double")).alias("value")))
