"""Column lists and types of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 9)
AMOUNT = T.DecimalType(20, 10)
YIELD = T.DecimalType(5, 2)

QUOTATION = T.StructType([
    T.StructField("units", T.LongType()),
    T.StructField("nano", T.IntegerType()),
])
MONEY = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("nano", T.IntegerType()),
])

CATALOG = T.StructType([
    T.StructField("figi", T.StringType(), False),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("instrument_type", T.StringType(), False),
    T.StructField("currency", T.StringType(), False),
    T.StructField("lot_size", T.IntegerType(), False),
    T.StructField("min_price_increment", PRICE, False),
    T.StructField("trading_status", T.StringType(), False),
    T.StructField("isin", T.StringType()),
    T.StructField("short_enabled_flag", T.BooleanType(), False),
    T.StructField("ipo_date", T.DateType()),
    T.StructField("issue_size", T.LongType()),
    T.StructField("sector", T.StringType()),
    T.StructField("real_exchange", T.StringType()),
    T.StructField("first_1min_candle_date", T.TimestampNTZType()),
    T.StructField("first_1day_candle_date", T.TimestampNTZType()),
    T.StructField("data_source_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
    T.StructField("last_loaded_time", T.TimestampNTZType()),
    T.StructField("enabled", T.BooleanType(), False),
])
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# columns an instrument refresh replaces; the rest belong to the user or the loaders
CATALOG_DESCRIPTIVE = [
    "ticker", "name", "instrument_type", "currency", "lot_size",
    "min_price_increment", "trading_status", "isin", "short_enabled_flag",
    "ipo_date", "issue_size", "sector", "real_exchange",
    "first_1min_candle_date", "first_1day_candle_date", "data_source_id",
]

# maximum lengths in characters of the catalog's string columns
CATALOG_LENGTHS = {
    "figi": 50, "ticker": 30, "instrument_type": 20, "currency": 3,
    "trading_status": 40, "isin": 12, "sector": 100, "real_exchange": 50,
}
CATALOG_REQUIRED = [
    "figi", "ticker", "name", "instrument_type", "currency", "lot_size",
    "min_price_increment", "trading_status",
]

CANDLES = T.StructType([
    T.StructField("figi", T.StringType(), False),
    T.StructField("time", T.TimestampNTZType(), False),
    T.StructField("open_price", PRICE, False),
    T.StructField("high_price", PRICE, False),
    T.StructField("low_price", PRICE, False),
    T.StructField("close_price", PRICE, False),
    T.StructField("volume", T.LongType(), False),
    T.StructField("interval_type", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("month", T.StringType(), False),
])
CANDLE_COLUMNS = [f.name for f in CANDLES.fields]
CANDLE_KEY = ["figi", "time", "interval_type"]
CANDLE_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]
CANDLE_PARTITIONS = ["interval_type", "month"]

DIVIDENDS = T.StructType([
    T.StructField("figi", T.StringType(), False),
    T.StructField("payment_date", T.TimestampType(), False),
    T.StructField("declared_date", T.TimestampType()),
    T.StructField("amount", AMOUNT, False),
    T.StructField("currency", T.StringType()),
    T.StructField("yield_percent", YIELD),
    T.StructField("created_at", T.TimestampType()),
])
DIVIDEND_COLUMNS = [f.name for f in DIVIDENDS.fields]
DIVIDEND_KEY = ["figi", "payment_date"]
DIVIDEND_VALUES = ["declared_date", "amount", "currency", "yield_percent"]

LEGACY_DIVIDENDS = T.StructType([T.StructField("id", T.LongType(), False)] + DIVIDENDS.fields)
LEGACY_DIVIDEND_COLUMNS = [f.name for f in LEGACY_DIVIDENDS.fields]

DATA_SOURCES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("description", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CANDLE_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("figi", T.StringType()),
    T.StructField("interval_type", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", QUOTATION),
    T.StructField("high", QUOTATION),
    T.StructField("low", QUOTATION),
    T.StructField("close", QUOTATION),
    T.StructField("volume", T.LongType()),
])
CANDLE_FEED_COLUMNS = [f.name for f in CANDLE_FEED.fields]

INSTRUMENT_FEED_COMMON = [
    "seq", "figi", "ticker", "name", "currency", "isin", "trading_status",
    "real_exchange", "lot", "min_price_increment", "api_trade_available_flag",
    "short_enabled_flag", "for_qual_investor_flag", "sector",
    "first_1min_candle_date", "first_1day_candle_date",
]
INSTRUMENT_FEED_KIND_COLUMNS = {
    "share": ["ipo_date", "issue_size", "issue_size_plan", "share_type", "div_yield_flag"],
    "bond": ["issue_size", "state_reg_date", "placement_date", "placement_price"],
    "etf": [],
}
INSTRUMENT_KINDS = ("share", "bond", "etf")
