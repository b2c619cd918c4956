"""Every version of a bar, with the period in which it was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.functions.times import as_instant


def bar_versions(bars: DataFrame) -> DataFrame:
    """Versions of each bar key in arrival order.

    ``bars`` are valid bars with ``seq`` and ``received_at``; copies share their
    ``seq``. A row starts a version if a price or the volume differs from the row
    before it, so a return to earlier values is a new version and a mere repeat is
    none. ``valid_to`` is null for the version that still holds. A key is one
    bar, so its window holds only that bar's arrivals.
    """
    key, values = schemas.CANDLE_KEY, schemas.CANDLE_VALUES
    arrivals = Window.partitionBy(*key).orderBy("seq")
    bar = F.struct(*values)
    changed = (bars.dropDuplicates([*key, "seq"]).withColumn("_before", F.lag(bar).over(arrivals))
               .where(F.col("_before").isNull() | (F.col("_before") != bar)))
    return changed.select(
        "figi", "time", *values, "interval_type", F.row_number().over(arrivals).alias("version"), "seq",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrivals).alias("valid_to"))


def bars_known_at(history: DataFrame, moment) -> DataFrame:
    """The bars as they were known at a moment, one row per key."""
    at = as_instant(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*schemas.CANDLE_KEY, *schemas.CANDLE_VALUES))
