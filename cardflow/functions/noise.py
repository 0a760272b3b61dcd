"""Repeatable bounded noise for the market mock.

A uniform draw is the first eight hex digits of ``md5(seed | row key | column)``
divided by 2**32: it depends only on the row and column, never on partitioning or
task order, so a rerun draws the same values.  A replayed envelope is the same
observation once more, so its rows share the draws of the first copy: else a card would
have two prices in one run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative volatility of each price under the mock.
PRICE_VOLATILITY = {
    "cardmarket_price": 0.03,
    "tcgplayer_price": 0.05,
    "ebay_price": 0.08,
    "amazon_price": 0.06,
    "coolstuffinc_price": 0.04,
}
PRICE_FLOOR = 0.30
PRICE_CEILING = 4.00
VIEWS_DELTA = (50, 550)
VIEWSWEEK_CHANGE = (-0.10, 0.20)


def uniform(seed: int, keys: Sequence[str | Column], column: str) -> Column:
    """A value in [0, 1) fixed by the seed, the row's key columns and the column name."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ] + [F.lit(column)]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def perturb_price(p: Column, u: Column, volatility: float, floor: float = PRICE_FLOOR,
                  ceiling: float = PRICE_CEILING) -> Column:
    """``max(floor p, min(ceiling p, round(p (1 + x), 2)))`` with x uniform on [-v, v];
    null and 0 pass through."""
    x = F.lit(-volatility) + u * F.lit(2.0 * volatility)
    moved = F.greatest(p * F.lit(floor), F.least(p * F.lit(ceiling), F.round(p * (F.lit(1.0) + x), 2)))
    return F.when(p.isNull() | (p == F.lit(0.0)), p).otherwise(moved)


def perturb_additive(x: Column, u: Column, lo: float, hi: float) -> Column:
    """``max(0, x + floor(w))`` with w uniform on [lo, hi]; null stays null."""
    w = F.lit(float(lo)) + u * F.lit(float(hi - lo))
    return F.when(x.isNotNull(), F.greatest(F.lit(0), x + F.floor(w).cast("long")))


def perturb_relative(x: Column, u: Column, lo: float, hi: float) -> Column:
    """``max(0, round(x (1 + w)))`` with w uniform on [lo, hi]; null stays null."""
    w = F.lit(float(lo)) + u * F.lit(float(hi - lo))
    moved = F.round(x.cast("double") * (F.lit(1.0) + w)).cast("long")
    return F.when(x.isNotNull(), F.greatest(F.lit(0).cast("long"), moved))
