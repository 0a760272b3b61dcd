"""Price alerts do not depend on how and in which order the envelopes arrive."""

import json
from datetime import datetime

from cardflow import jobs
from cardflow.sources import landing
from cardflow.sources.schemas import ENVELOPE_SCHEMA
from cardflow.streaming import price_alerts


def _arrive(spark, tmp_path, name, parts, earlier):
    inbox, state = str(tmp_path / name / "inbox"), str(tmp_path / name)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(inbox)
        for _ in range(2):  # a restart repeats nothing
            price_alerts.watch(spark, inbox, "*.parquet", earlier, f"{state}/state", f"{state}/checkpoint")
    return price_alerts.read_alerts(spark, f"{state}/state")


def test_late_envelopes_add_change_and_withdraw_alerts(spark, tmp_path):
    """Made-up prices of one card; the envelopes of days 2 and 4 come last."""

    def envelope(day, price, name="x"):
        data = {"data": [{"id": 1, "card_prices": [{"cardmarket_price": price}]}]}
        return (f"{name}{day}", "pre", "u", 200, json.dumps(data), datetime(2025, 1, day), False)

    log = lambda *rows: spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    earlier = spark.createDataFrame([(1, datetime(2024, 12, 1), 9.0), (2, datetime(2024, 12, 1), 1.0)],
                                    "card_id long, valid_from timestamp_ntz, cardmarket_price double")
    first = [log(envelope(1, "8.00"), envelope(3, "6.00"), envelope(5, "5.00"), envelope(6, "0.00"), envelope(7, "5.00"))]
    found = lambda df: sorted((r.ingesta_ts.day, r.cardmarket_price, r.previous_low) for r in df.collect())
    assert found(_arrive(spark, tmp_path, "first", first, earlier)) == [(1, 8.0, 9.0), (3, 6.0, 8.0), (5, 5.0, 6.0)]
    late = [log(envelope(2, "7.00"), envelope(4, "4.00")), log(envelope(1, None, "y"))]
    # day 3 has a new previous low, day 5 is no longer one, and day 1 lost its price to a greater id
    expected = [(2, 7.0, 9.0), (3, 6.0, 7.0), (4, 4.0, 6.0)]
    assert found(_arrive(spark, tmp_path, "late", first + late, earlier)) == expected


def test_any_split_gives_the_same_alerts(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    log = landing.read_table(spark, source, landing.ENVELOPES)
    earlier = landing.read_table(spark, source, landing.PRICE_VERSIONS)
    parts = [log.where(f"crc32(ingesta_id) % 3 = {i}") for i in range(3)]
    got = _arrive(spark, tmp_path, "split", [*parts, parts[0]], earlier).collect()
    expected = jobs.streaming_price_alerts(spark, source).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected)) and expected
