"""Percent-change values and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITE_CHANGE = "+∞%"


def delta_pct_sql(value1: str, value2: str) -> str:
    """``(value2 - value1) / value1 * 100``; null for a zero or null base (SQL)."""
    return f"try_divide({value2} - {value1}, CASE WHEN {value1} != 0 THEN {value1} END) * 100.0D"


def fixed_sql(value: str, decimals: int, thousands: bool = False) -> str:
    text = f"format_number({value}, {int(decimals)})"
    return text if thousands else f"replace({text}, ',', '')"


def delta_label_sql(value1: str, value2: str) -> str:
    """One-decimal change label with ``+`` only for a rise; ``+∞%`` for a zero base (SQL)."""
    pct = delta_pct_sql(value1, value2)
    return (
        f"CASE WHEN {value1} = 0 THEN '{INFINITE_CHANGE}' "
        f"WHEN {pct} > 0 THEN concat('+', {fixed_sql(pct, 1)}, '%') "
        f"ELSE concat({fixed_sql(pct, 1)}, '%') END"
    )


def fixed(value: Column, decimals: int, thousands: bool = False) -> Column:
    """Fixed-point text of a double, as Python's ``format`` prints it.

    ``format_number`` rounds the exact binary value, so 0.35 prints as 0.3 like
    Python does. The thousands separator is removed unless asked for.
    """
    text = F.format_number(value, decimals)
    return text if thousands else F.regexp_replace(text, ",", "")
