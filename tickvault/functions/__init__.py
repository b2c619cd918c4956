"""Column expressions shared by the jobs; all run inside the JVM."""

from tickvault.functions.money import money_to_decimal, rounded_yield
from tickvault.functions.labels import clean_name, share_type_label, status_label
from tickvault.functions.times import as_instant, as_wall_clock, month_label

__all__ = [
    "money_to_decimal", "rounded_yield", "clean_name", "share_type_label",
    "status_label", "as_instant", "as_wall_clock", "month_label",
]
