"""Reports over time: ban-list changes, monthly prices, archetype prices, the value of
collections, and how the arbitrage ranking would have done."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import text
from cardflow.operators.aggregates import exact_median
from cardflow.operators.joins import as_of_join
from cardflow.operators.keyed import day_bucket, latest_per_key, neighbour_in_key
from cardflow.plans.facts import arbitrage_scores
from cardflow.plans.history import PRINTING
from cardflow.sources.lookups import BAN_STATUSES
from cardflow.sources.schemas import PRICE_COLUMNS

BROADCAST_GROUPS = 100_000  # pairs of set name and rarity; a larger table is shuffled


def _known_price(price: str | Column) -> Column:
    """A price of 0 says that a venue has none."""
    return F.nullif(F.col(price) if isinstance(price, str) else price, F.lit(0.0))


def _status(ban: Column) -> Column:
    """One of the ban-list statuses, ignoring case and outer spaces; all else is Unlimited."""
    found = F.lit("Unlimited")
    for name, _ in BAN_STATUSES:
        found = F.when(F.upper(F.trim(ban)) == name.upper(), name).otherwise(found)
    return found


def ban_change_impact(ban_history: DataFrame, flat_cards: DataFrame) -> DataFrame:
    """One row for each change of a card's TCG status, with its mean weekly views and
    Cardmarket price in the period before and in the one that starts.

    Neighbouring versions with the same status form one period.  Per card and run one value
    counts: that of the greatest envelope id, then the greatest.
    """
    versions = ban_history.where("card_id is not null").groupBy("card_id", "valid_from").agg(
        F.max(F.struct("scd_id", _status(F.col("ban_tcg")).alias("status")))["status"].alias("status")
    )
    before = neighbour_in_key(versions, ["card_id"], ["valid_from"], "status", "before", day_bucket("valid_from"))
    periods = before.where(~F.col("status").eqNullSafe(F.col("before"))).select(
        "card_id", F.col("valid_from").alias("changed_at"), "status"
    ).checkpoint()
    newest = lambda value: F.max(F.struct("ingesta_id", value))[value].alias(value)
    runs = flat_cards.where("card_id is not null").groupBy("card_id", "ingesta_ts").agg(
        newest("viewsweek"), newest("cardmarket_price")
    )
    in_period = as_of_join(runs, periods, "card_id", "ingesta_ts", "changed_at", "period").where("period is not null")
    means = in_period.groupBy("card_id", F.col("period.changed_at").alias("changed_at")).agg(
        F.avg("viewsweek").alias("views"), F.avg("cardmarket_price").alias("price")
    )
    states = periods.join(means, ["card_id", "changed_at"], "left")
    state = F.struct("status", "views", "price")
    changes = neighbour_in_key(states, ["card_id"], ["changed_at"], state, "old", day_bucket("changed_at"))
    return changes.where("old is not null").select(
        "card_id", "changed_at", F.col("old.status").alias("old_status"), F.col("status").alias("new_status"),
        F.col("old.views").alias("views_before"), F.col("views").alias("views_after"),
        F.col("old.price").alias("price_before"), F.col("price").alias("price_after"),
    )


def monthly_price_evolution(price_history: DataFrame, as_of: datetime) -> DataFrame:
    """Opening, closing, lowest, highest and time-weighted mean Cardmarket price per card and
    calendar month, over the versions in force in it up to ``as_of``.

    Versions are cut at month borders, so each part counts for its own time only.  The five
    prices are null if no version in force has one.
    """
    end_of_all = F.lit(as_of).cast("timestamp_ntz")
    held = price_history.where("card_id is not null").select(
        "card_id", "valid_from", F.least(F.coalesce("valid_to", end_of_all), end_of_all).alias("until"),
        _known_price("cardmarket_price").alias("price"),
    ).where("until > valid_from")
    last = F.expr("to_date(until - interval '0.000001' second)")
    months = F.sequence(F.trunc("valid_from", "month"), last, F.expr("interval 1 month"))
    parts = held.withColumn("month", F.explode(months))
    start, end = (F.col(c).cast("timestamp_ntz") for c in ("month", "next_month"))
    parts = parts.withColumn("next_month", F.add_months("month", 1)).withColumn(
        "time", F.timestamp_diff("MICROSECOND", F.greatest("valid_from", start), F.least("until", end)).cast("double")
    )
    priced = F.col("price").isNotNull()
    point = F.when(priced, F.struct("valid_from", "price"))
    low, high = F.min("price"), F.max("price")
    mean = F.sum(F.col("price") * F.col("time")) / F.sum(F.when(priced, F.col("time")))
    return parts.groupBy("card_id", "month").agg(
        F.min(point)["price"].alias("open_price"), F.max(point)["price"].alias("close_price"),
        low.alias("low_price"), high.alias("high_price"),
        F.when(low == high, low).otherwise(mean).alias("mean_price"),
        F.count_if(F.col("valid_from") >= start).alias("new_versions"),
    )


def archetype_price_index(flat_cards: DataFrame) -> DataFrame:
    """Per archetype and ingestion run: its cards, those with a price, and their exact median
    Cardmarket price.  A card counts under the archetype that it had in the run."""
    # the greatest envelope id, then the greatest price, then the smallest archetype
    rows = flat_cards.where("card_id is not null").groupBy("card_id", "ingesta_ts", "ingesta_id", "cardmarket_price").agg(
        F.min("archetype").alias("archetype")
    )
    chosen = rows.groupBy("card_id", "ingesta_ts").agg(
        F.max(F.struct("ingesta_id", "cardmarket_price", "archetype")).alias("best")
    ).select("ingesta_ts", "best.*")
    cards = chosen.select(
        text.blank_to_null("archetype").alias("archetype_id"), "ingesta_ts", _known_price("cardmarket_price").alias("price")
    ).where("archetype_id is not null").checkpoint()
    counts = cards.groupBy("archetype_id", "ingesta_ts").agg(F.count("*").alias("cards"), F.count("price").alias("priced_cards"))
    medians = exact_median(cards, ["archetype_id", "ingesta_ts"], "price", "median_price")
    return counts.join(medians, ["archetype_id", "ingesta_ts"], "left")


def _in_force(history: DataFrame, dates: list[Column]) -> DataFrame:
    """The version of each card that was open just before each date, as ``as_of``."""
    known = lambda date: (F.col("valid_from") < date) & (F.col("valid_to").isNull() | (F.col("valid_to") >= date))
    at = history.withColumn("as_of", F.explode(F.filter(F.array(*dates), known)))
    return latest_per_key(at, ["as_of", "card_id"], ["valid_from", "scd_id"])


def arbitrage_backtest(price_history: DataFrame, ban_history: DataFrame, stage_cards: DataFrame,
                       dates: list[datetime]) -> DataFrame:
    """Per date and score band, the margins that the arbitrage ranking of that date promised
    and those realised by selling one month later.

    The state of all inputs is taken at every date in one pass, and nothing observed at or
    after a date counts for it.  Both histories must leave out versions that were closed
    before the landing log began.
    """
    months_later = {date: date.replace(year=date.year + date.month // 12, month=date.month % 12 + 1) for date in dates}
    moments = sorted({*months_later, *months_later.values()})
    at = [F.lit(moment).cast("timestamp_ntz") for moment in moments]
    prices = _in_force(price_history, at).select("as_of", "card_id", *PRICE_COLUMNS, "best_sell_price", "price_margin_pct")
    bans = _in_force(ban_history, at).select("as_of", "card_id", "ban_tcg")
    seen = F.struct("ingesta_ts", "ingesta_id", "viewsweek")
    newest = stage_cards.groupBy("card_id").agg(*[
        F.max(F.when(F.col("ingesta_ts") < moment, seen)).alias(f"at_{i}") for i, moment in enumerate(at)
    ])
    views = newest.select("card_id", F.inline(F.array(*[
        F.struct(moment.alias("as_of"), F.col(f"at_{i}.viewsweek").alias("viewsweek")) for i, moment in enumerate(at)
    ]))).checkpoint()
    top = F.broadcast(views.groupBy("as_of").agg(F.max("viewsweek").alias("top")))  # one row for each date
    keys = ["as_of", "card_id"]
    cards = prices.join(bans, keys, "left").join(views, keys, "left").join(top, "as_of", "left")
    scored = arbitrage_scores(cards, F.col("top")).select(*keys, "iva_semaforo", _known_price("cardmarket_price").alias("buy"), "best_sell_price")
    scored = scored.checkpoint()
    later = scored.select(F.add_months("as_of", -1).cast("timestamp_ntz").alias("as_of"), "card_id", F.col("best_sell_price").alias("sale"))
    bought = scored.where(F.col("as_of").isin([F.lit(d).cast("timestamp_ntz") for d in dates])).join(later, keys, "left")
    realised = (F.col("sale") - F.col("buy")) / F.col("buy")
    return bought.groupBy(F.to_date("as_of").alias("as_of"), "iva_semaforo").agg(
        F.count("*").alias("cards"),
        F.avg((F.col("best_sell_price") - F.col("buy")) / F.col("buy")).alias("expected_margin"),
        F.avg(realised).alias("realised_margin"), F.count_if(realised > 0).alias("profitable_cards"),
    )


def holdings(orders: DataFrame, items: DataFrame, dim_sets: DataFrame) -> DataFrame:
    """Copies of printings held by collectors: ``collector_id``, ``set_sk`` and ``copies``.

    Every ordered item is a holding of its customer.  Part numbers stand for printings,
    counted around the printing dimension.
    """
    quantity = F.col("l_quantity").cast("double")
    is_held = F.col("l_partkey").isNotNull() & (quantity > 0) & (quantity < float("inf"))
    size = F.greatest(dim_sets.agg(F.count("*")).scalar(), F.lit(1))
    held = items.where(is_held).join(orders.where("o_custkey is not null"), F.col("l_orderkey") == F.col("o_orderkey"))
    number = (F.pmod(F.col("l_partkey").cast("long"), size) + 1).cast("long")
    return held.groupBy(F.col("o_custkey").cast("long").alias("collector_id"), number.alias("set_sk")).agg(F.sum(quantity).alias("copies"))


def collection_valuation(held: DataFrame, dim_sets: DataFrame, set_prices: DataFrame) -> DataFrame:
    """Copies and value of every collection per set name and rarity, at current prices and at
    those first seen; a missing price counts as 0.

    Copies are added up per collector and printing before prices are joined.  Printings and
    the pairs of set name and rarity travel as numbers, and the names join the sums at the end.
    """
    printing = F.struct(*PRINTING)
    version = F.struct("valid_from", "set_name", "set_price")
    prices = set_prices.groupBy(printing.alias("printing")).agg(
        F.max(F.when(F.col("valid_to").isNull(), version)).alias("now"), F.min(version).alias("first")
    )
    numbers = dim_sets.groupBy(printing.alias("printing")).agg(F.min("set_sk").alias("printing_no"))
    printings = prices.join(numbers, "printing").select(
        "printing", "printing_no", F.struct("now.set_name", "printing.set_rarity").alias("names"),
        F.col("now.set_price").alias("now"), F.col("first.set_price").alias("first"),
    ).checkpoint()
    groups = printings.groupBy("names").agg(F.min("printing_no").alias("group_no")).checkpoint()
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    priced = dim_sets.select("set_sk", printing.alias("printing")).join(printings.join(groups, "names"), "printing")
    copies, now, first = F.col("copies"), F.col("now"), F.col("first")
    rows = held.join(priced.select("set_sk", "printing_no", "group_no", "now", "first"), "set_sk").drop("set_sk")
    values = rows.repartition("collector_id", "group_no").groupBy("collector_id", "group_no").agg(
        F.count_distinct("printing_no").alias("printings"), F.sum("copies").alias("copies"),
        F.sum(F.when(now.isNull(), copies).otherwise(0.0)).alias("unpriced_copies"),
        F.sum(copies * F.coalesce(now, F.lit(0.0))).alias("current_value"),
        F.sum(copies * F.coalesce(first, F.lit(0.0))).alias("first_value"),
    )
    return values.join(groups, "group_no").select("collector_id", "names.*", *values.columns[2:])
