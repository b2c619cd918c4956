"""Where the stored catalog and the provider's lists disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["ticker", "name", "instrument_type", "currency", "lot_size", "min_price_increment", "trading_status",
            "isin", "short_enabled_flag", "ipo_date", "issue_size", "sector", "real_exchange"]


def catalog_drift(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Instruments that are new, gone or changed, with the names of the columns that differ.

    Both sides have one row per figi. Two nulls are equal; text is compared as it is.
    """
    sides = (stored.select("figi", "enabled", F.struct(*COMPARED).alias("stored"))
             .join(listed.select("figi", F.struct(*COMPARED).alias("listed")), "figi", "full_outer"))
    new, gone = F.col("stored").isNull(), F.col("listed").isNull()
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"listed.{c}")), F.lit(c)) for c in COMPARED]))
    return (sides.withColumn("differences", F.when(new | gone, F.array().cast("array<string>")).otherwise(differs))
            .where(new | gone | (F.size("differences") > 0))
            .select("figi", F.when(new, "new").when(gone, "gone").otherwise("changed").alias("change"), "differences",
                    F.col("listed.trading_status").alias("trading_status"), "enabled"))
