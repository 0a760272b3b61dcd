"""The market mock: bounded, repeatable, and null and zero pass through."""

from pyspark.sql import functions as F

from cardflow.functions import noise


def test_price_moves_are_bounded_and_clamped(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 50 + 1).cast("double").alias("p"))
    u = noise.uniform(11, ["id"], "p")
    small = noise.perturb_price(F.col("p"), u, 0.05)
    wild = noise.perturb_price(F.col("p"), u, 5.0)
    rows = df.select("p", small.alias("s"), wild.alias("w")).collect()
    assert all(abs(r.s - r.p) <= 0.05 * r.p + 0.005 + 1e-9 for r in rows)
    assert all(0.3 * r.p - 1e-9 <= r.w <= 4.0 * r.p + 1e-9 for r in rows)
    assert any(abs(r.w - 0.3 * r.p) < 1e-9 for r in rows) and any(abs(r.w - 4.0 * r.p) < 1e-9 for r in rows)


def test_null_and_zero_pass_and_draws_repeat(spark):
    df = spark.createDataFrame([(1, None), (2, 0.0), (3, 2.5)], "id long, p double")
    u = noise.uniform(3, ["id"], "p")
    first = df.select(noise.perturb_price(F.col("p"), u, 0.08).alias("x")).collect()
    again = df.repartition(3).orderBy("id").select(noise.perturb_price(F.col("p"), u, 0.08).alias("x")).collect()
    assert first[0].x is None and first[1].x == 0.0 and first == again


def test_counter_moves(spark):
    df = spark.createDataFrame([(1, 100, 100), (2, None, None), (3, 0, 0)], "id long, v long, w long")
    u = noise.uniform(5, ["id"], "v")
    rows = df.select(noise.perturb_additive(F.col("v"), u, 50, 550).alias("v"),
                     noise.perturb_relative(F.col("w"), u, -0.1, 0.2).alias("w")).collect()
    assert 150 <= rows[0].v <= 650 and 90 <= rows[0].w <= 120
    assert rows[1].v is None and rows[1].w is None
    assert rows[2].w == 0


def test_mock_job_moves_only_effective_values_within_bounds(spark, data_dir):
    import os

    from cardflow import jobs
    from cardflow.functions.noise import PRICE_VOLATILITY

    src = os.path.join(data_dir, "odd")
    mocked = jobs.mock_market_noise(spark, src)
    plain = jobs.flatten_cards(spark, src)
    moved = set(PRICE_VOLATILITY) | {"views", "viewsweek", "is_mocked", "flat_processed_ts"}
    same = [c for c in plain.columns if c not in moved]
    assert mocked.select(*same).exceptAll(plain.select(*same)).count() == 0
    assert plain.select(*same).exceptAll(mocked.select(*same)).count() == 0
    for r in mocked.collect():
        assert r.is_mocked
        for col, v in PRICE_VOLATILITY.items():
            p, q = getattr(r, f"api_{col}"), getattr(r, col)
            if p is None or p == 0.0:
                assert q == p
            else:
                assert abs(q - p) <= v * p + 0.005 + 1e-9 and 0.3 * p - 1e-9 <= q <= 4 * p + 1e-9
        if r.api_views is None:
            assert r.views is None
        else:
            assert r.api_views + 50 <= r.views <= r.api_views + 550 or r.views == 0
        if r.api_viewsweek is None:
            assert r.viewsweek is None
        else:
            assert round(r.api_viewsweek * 0.9) - 1 <= r.viewsweek <= round(r.api_viewsweek * 1.2) + 1
