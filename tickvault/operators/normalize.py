"""Flatten landed provider records into store-ready rows.

Rows that landed twice share their ``seq`` and are identical, so each
normalization keeps one row per ``seq``. Prices stay exact decimals; provider
instants become UTC wall clocks; status enums become short labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.labels import (
    NORMAL_TRADING_ENUM, clean_name, share_type_label, status_label,
)
from tickvault.functions.money import money_to_decimal, rounded_yield
from tickvault.operators.series import latest_per_key

TYPE_ORDER = {"share": 1, "bond": 2, "etf": 3}

UNION_COLUMNS = [
    "seq", "figi", "ticker", "name", "instrument_type", "currency", "lot_size",
    "min_price_increment", "trading_status", "api_trade_available_flag",
    "short_enabled_flag", "isin", "ipo_date", "issue_size", "sector", "real_exchange",
    "first_1min_candle_date", "first_1day_candle_date",
]


def _once(rows: DataFrame) -> DataFrame:
    """One row per ``seq``: copies of a landed row collapse."""
    return rows.dropDuplicates(["seq"])


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False)).alias(c)


def _positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c)).cast(T.LongType()).alias(c)


def _common(feed: DataFrame, instrument_type: str) -> list[Column]:
    return [
        F.col("seq"), F.col("figi"), F.col("ticker"), clean_name(F.col("name")).alias("name"),
        F.lit(instrument_type).alias("instrument_type"), F.col("currency"),
        F.col("lot").alias("lot_size"),
        money_to_decimal(F.col("min_price_increment")).alias("min_price_increment"),
        status_label(F.col("trading_status")).alias("trading_status"),
        _flag("api_trade_available_flag"), _flag("short_enabled_flag"),
        _flag("for_qual_investor_flag"),
        F.nullif(F.col("isin"), F.lit("")).alias("isin"),
        F.col("real_exchange"),
        F.nullif(F.col("sector"), F.lit("")).alias("sector"),
        F.col("first_1min_candle_date").cast("timestamp_ntz").alias("first_1min_candle_date"),
        F.col("first_1day_candle_date").cast("timestamp_ntz").alias("first_1day_candle_date"),
    ]


def normalize_shares(feed: DataFrame) -> DataFrame:
    rows = _once(feed.where(F.col("kind") == "share"))
    return rows.select(
        *_common(rows, "share"),
        F.to_date(F.col("ipo_date")).alias("ipo_date"),
        _positive("issue_size"), _positive("issue_size_plan"),
        share_type_label(F.col("share_type")).alias("share_type"),
        _flag("div_yield_flag"),
    )


def normalize_bonds(feed: DataFrame) -> DataFrame:
    rows = _once(feed.where(F.col("kind") == "bond"))
    return rows.select(
        *_common(rows, "bond"),
        F.lit(None).cast(T.DateType()).alias("ipo_date"),
        _positive("issue_size"),
        F.to_date(F.col("state_reg_date")).alias("state_reg_date"),
        F.to_date(F.col("placement_date")).alias("placement_date"),
        money_to_decimal(F.col("placement_price"), null_as_zero=False).alias("placement_price"),
        F.col("placement_price.currency").alias("placement_currency"),
    )


def normalize_etfs(feed: DataFrame) -> DataFrame:
    rows = _once(feed.where(F.col("kind") == "etf"))
    return rows.select(
        *_common(rows, "etf"),
        F.lit(None).cast(T.DateType()).alias("ipo_date"),
        F.lit(None).cast(T.LongType()).alias("issue_size"),
    )


def normalized_instruments(feed: DataFrame) -> DataFrame:
    """Shares, bonds and ETFs normalized, in the shared column set."""
    parts = [normalize_shares(feed), normalize_bonds(feed), normalize_etfs(feed)]
    return (parts[0].select(*UNION_COLUMNS)
            .unionByName(parts[1].select(*UNION_COLUMNS))
            .unionByName(parts[2].select(*UNION_COLUMNS)))


def union_instruments(feed: DataFrame) -> DataFrame:
    """One row per figi: the latest type (share, bond, etf) wins, then the latest seq."""
    rows = normalized_instruments(feed).where(F.col("figi").isNotNull())
    rank = F.create_map(*[x for k, v in TYPE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    ranked = rows.withColumn("_order", F.struct(rank[F.col("instrument_type")], F.col("seq")))
    return latest_per_key(ranked, ["figi"], "_order").select(*UNION_COLUMNS)


def filter_normal_trading(feed: DataFrame) -> DataFrame:
    """Landed records whose status is exactly normal trading."""
    return feed.where(F.col("trading_status") == NORMAL_TRADING_ENUM)


def normalize_candles(feed: DataFrame, once: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Provider bars as exact decimal prices and UTC wall-clock times.

    With ``once`` copies of a landed row collapse here. Loaders pass False:
    they keep the highest ``seq`` per bar key anyway, which collapses copies
    without a separate shuffle of the whole feed. ``keep`` names further feed
    columns to carry along.
    """
    rows = _once(feed) if once else feed
    return rows.select(
        "seq", "figi", "interval_type",
        F.col("time").cast("timestamp_ntz").alias("time"),
        *[money_to_decimal(F.col(p)).alias(f"{p}_price") for p in ("open", "high", "low", "close")],
        "volume", *keep,
    )


def normalize_dividends(feed: DataFrame) -> DataFrame:
    """Provider dividends as exact amounts and two-decimal yields, with a reason
    for rows that cannot be stored."""
    rows = _once(feed)
    net = F.col("dividend_net")
    yld = rounded_yield(F.col("yield_value"))
    reason = (F.when(F.col("payment_date").isNull(), F.lit("no_payment_date"))
              .when(F.col("yield_value").isNotNull() & yld.isNull(), F.lit("yield_out_of_range")))
    return rows.select(
        "seq", "figi", "payment_date", "declared_date",
        money_to_decimal(net, 20, 10).alias("amount"),
        F.when(net.isNull(), F.lit("")).otherwise(net["currency"]).alias("currency"),
        yld.alias("yield_percent"),
        reason.alias("reason"),
    )
