"""Price, margin, penalty and score expressions of the arbitrage model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ban-list penalty weights on the TCG status, compared ignoring case.
BAN_PENALTY_WEIGHTS = {"FORBIDDEN": 0.0, "LIMITED": 0.4, "SEMI-LIMITED": 0.7}
BAN_PENALTY_DEFAULT = 1.0

# Resale venues in tie-break order, with the price column each one sells at.
SELL_VENUES = [("eBay", "ebay_price"), ("TCGPlayer", "tcgplayer_price"), ("Amazon", "amazon_price")]

# Score bands: above 0.7 high, from 0.3 medium, else low.
SCORE_BANDS = [(0.7, "Alta", "gt"), (0.3, "Media", "ge")]
SCORE_BAND_DEFAULT = "Baja"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def status_penalty(
    status: str | Column,
    weights: dict[str, float] = BAN_PENALTY_WEIGHTS,
    default: float = BAN_PENALTY_DEFAULT,
) -> Column:
    """Penalty factor of a ban status, ignoring case but not spaces; unknown or null gives ``default``."""
    upper = F.upper(_c(status))
    expr = None
    for key, weight in weights.items():
        cond = upper == F.lit(key)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    return expr.otherwise(F.lit(float(default)))


def best_price(cols: Sequence[str | Column]) -> Column:
    """Greatest of the sell prices, each null counted as 0."""
    return F.greatest(*[F.coalesce(_c(c), F.lit(0.0)) for c in cols])


def round_half_up(x: Column, places: int) -> Column:
    """Rounds half away from zero (``round`` on doubles rounds the decimal text)."""
    return F.round(x, places)


def price_margin(buy: str | Column, best: str | Column, places: int = 4) -> Column:
    """``(best - buy) / buy`` rounded; null when buy is null or 0.  A ratio, not a percentage."""
    buy_c = _c(buy)
    ratio = F.when(buy_c != F.lit(0.0), (_c(best) - buy_c) / buy_c)
    return round_half_up(ratio, places)


def best_venue(best: str | Column, venues: Sequence[tuple[str, str]] = SELL_VENUES) -> Column:
    """The first venue whose price (null as 0) equals the best price."""
    best_c = _c(best)
    expr = None
    for label, col in venues:
        cond = F.coalesce(F.col(col), F.lit(0.0)) == best_c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def low_price_penalty(buy: str | Column, cut: float = 0.10, factor: float = 0.5) -> Column:
    """``factor`` when the buy price is null or at most ``cut``, else 1.0."""
    buy_c = _c(buy)
    return F.when(buy_c.isNull() | (buy_c <= F.lit(cut)), F.lit(factor)).otherwise(F.lit(1.0))


def viability_score(margin: str | Column, *factors: str | Column, places: int = 4) -> Column:
    """``round(coalesce(margin, 0) x factor1 x factor2 ..., places)``, uncapped."""
    expr = F.coalesce(_c(margin), F.lit(0.0))
    for f in factors:
        expr = expr * _c(f)
    return round_half_up(expr, places)


def score_band(score: str | Column, bands=SCORE_BANDS, default: str = SCORE_BAND_DEFAULT) -> Column:
    """Label of the first band whose cut the score passes (``gt`` strict, ``ge`` inclusive)."""
    s = _c(score)
    expr = None
    for cut, label, op in bands:
        cond = s > F.lit(cut) if op == "gt" else s >= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def vote_ratio(up: str | Column, down: str | Column, places: int = 4) -> Column:
    """``up / (up + down)`` rounded; null with no votes or when either count is null."""
    u, d = _c(up), _c(down)
    total = u + d
    return round_half_up(F.when(total != F.lit(0), u.cast("double") / total.cast("double")), places)


def normalize_by(x: str | Column, top: Column, places: int = 4) -> Column:
    """``round(coalesce(x, 0) / top, places)``; 0 when ``top`` is 0 or null."""
    ratio = F.coalesce(_c(x), F.lit(0)).cast("double") / top.cast("double")
    return F.when(top.isNull() | (top == F.lit(0)), F.lit(0.0)).otherwise(round_half_up(ratio, places))


def band_by_mean(x: str | Column, mean: Column, up: str = "SUBIENDO", down: str = "BAJANDO",
                 flat: str = "ESTABLE") -> Column:
    """``up`` above the mean, ``down`` below half of it, else (null included) ``flat``."""
    v = _c(x)
    return (
        F.when(v > mean, F.lit(up))
        .when(v < mean / F.lit(2.0), F.lit(down))
        .otherwise(F.lit(flat))
    )
