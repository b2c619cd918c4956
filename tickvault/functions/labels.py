"""Text clean-up and enum labels for provider instrument records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_PREFIX = "SECURITY_TRADING_STATUS_"

# The 17 trading statuses the catalog knows, provider enum suffix -> stored label.
# Thirteen are the suffix lower-cased; four are irregular.
TRADING_STATUS_LABELS = {
    "UNSPECIFIED": "unspecified",
    "NOT_AVAILABLE_FOR_TRADING": "not_available",
    "OPENING_PERIOD": "opening_period",
    "CLOSING_PERIOD": "closing_period",
    "BREAK_IN_TRADING": "break_in_trading",
    "NORMAL_TRADING": "normal_trading",
    "CLOSING_AUCTION": "closing_auction",
    "DARK_POOL_AUCTION": "dark_pool_auction",
    "DISCRETE_AUCTION": "discrete_auction",
    "OPENING_AUCTION_PERIOD": "opening_auction_period",
    "TRADING_AT_CLOSING_AUCTION_PRICE": "trading_at_close_price",
    "SESSION_ASSIGNED": "session_assigned",
    "SESSION_CLOSE": "session_close",
    "SESSION_OPEN": "session_open",
    "DEALER_NORMAL_TRADING": "dealer_normal_trading",
    "DEALER_BREAK_IN_TRADING": "dealer_break",
    "DEALER_NOT_AVAILABLE_FOR_TRADING": "dealer_not_available",
}

NORMAL_TRADING = "normal_trading"
NORMAL_TRADING_ENUM = STATUS_PREFIX + "NORMAL_TRADING"

# share type enum -> stored label; any other value becomes empty
SHARE_TYPE_LABELS = {
    "SHARE_TYPE_COMMON": "common",
    "SHARE_TYPE_PREFERRED": "preferred",
}


def _literal_map(mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def status_label(status: Column) -> Column:
    """Provider status enum to its short label; unknown ones give ``unknown``.

    NULL stays NULL so that constraint checks can report it.
    """
    enum_map = _literal_map({STATUS_PREFIX + k: v for k, v in TRADING_STATUS_LABELS.items()})
    return F.when(status.isNotNull(),
                  F.coalesce(F.try_element_at(enum_map, status), F.lit("unknown")))


def conform_status(status: Column) -> Column:
    """Map an enum-form status to its label and keep short labels as they are."""
    return F.when(status.startswith(STATUS_PREFIX), status_label(status)).otherwise(status)


def share_type_label(share_type: Column) -> Column:
    """``common``, ``preferred`` or the empty string."""
    return F.coalesce(F.try_element_at(_literal_map(SHARE_TYPE_LABELS), share_type), F.lit(""))


def clean_name(name: Column) -> Column:
    """Each tab, CR and LF becomes one space; nothing else changes."""
    return F.translate(name, "\t\r\n", "   ")
