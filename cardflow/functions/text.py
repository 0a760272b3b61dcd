"""String cleaning and flag expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of the card type behind each type flag, matched ignoring case.
CARD_TYPE_FLAGS = {
    "is_monster": ["monster"],
    "is_spell": ["spell"],
    "is_trap": ["trap"],
    "is_extra_deck": ["fusion", "synchro", "xyz", "link"],
}

# Substrings of the rarity that make a printing high-rarity, matched ignoring case.
HIGH_RARITY_PATTERNS = ["secret rare", "ultra rare", "starlight rare", "ghost rare", "collector"]


def trim_spaces(col: str | Column) -> Column:
    """Removes leading and trailing U+0020 only; tabs and other white space stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def blank_to_null(col: str | Column) -> Column:
    """Trimmed text, null when nothing is left."""
    return F.nullif(trim_spaces(col), F.lit(""))


def contains_any(col: str | Column, patterns: Sequence[str]) -> Column:
    """True when the text contains any pattern ignoring case; false for null text."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for p in patterns:
        cond = c.contains(p.lower())
        expr = cond if expr is None else (expr | cond)
    return F.coalesce(expr, F.lit(False))


def equals_any(cols: Sequence[str | Column], value) -> Column:
    """True when any column equals ``value`` exactly; never null."""
    expr = None
    for col in cols:
        c = F.col(col) if isinstance(col, str) else col
        cond = c.eqNullSafe(F.lit(value))
        expr = cond if expr is None else (expr | cond)
    return expr
