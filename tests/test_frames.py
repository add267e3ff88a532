"""Dense frames, standardisation, next-frame pairs, losses and slot vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickgrid.operators import frames


def _frames(spark, n_days=2, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(n_days):
        for s in range(239):
            px = np.zeros(2048, dtype=np.float32)
            if s % 3 == 0:
                px[rng.integers(0, 2048, 5)] = rng.random(5).astype(np.float32)
            rows.append(("600000", f"2024-01-0{d + 2}", s, px.tolist()))
    df = spark.createDataFrame(rows, "stock_id string, trade_date string, slot int, pixels array<float>")
    return df.withColumn("trade_date", F.col("trade_date").cast("date"))


def test_standardize_matches_numpy(spark):
    one = np.zeros(2048, dtype=np.float32)
    one[0] = 1.0
    df = spark.createDataFrame([("a", 0, one.tolist()), ("a", 1, [0.0] * 2048)], "stock_id string, slot int, pixels array<float>")
    df = df.withColumn("trade_date", F.lit("2024-01-02").cast("date"))
    out = {r["slot"]: r["pixels"] for r in frames.frame_standardize(df).collect()}
    assert out[0][0] == pytest.approx(45.230690, rel=1e-5)
    assert out[0][1] == pytest.approx(-0.022096, rel=1e-4)
    assert set(out[1]) == {0.0}


def _cells(df):
    """The non-zero positions of dense frames as stored cells."""
    at = df.select("stock_id", "trade_date", "slot", F.posexplode("pixels").alias("i", "pixel")).where("pixel <> 0")
    return at.selectExpr("stock_id", "trade_date", "slot", "i div 1024 AS channel", "i div 32 % 32 AS y", "i % 32 AS x", "CAST(pixel AS double) AS pixel")


def test_frames_are_filled_between_cells(spark):
    df = _frames(spark)
    got = frames.heatmap_frames(_cells(df), df.select("stock_id", "trade_date").distinct())
    key = lambda r: (str(r["trade_date"]), r["slot"], r["pixels"])
    assert sorted(map(key, got.collect())) == sorted(map(key, df.collect()))


def test_pairs_and_persistence_loss(spark):
    df = _frames(spark)
    assert frames.next_frame_pairs(df).count() == 2 * 238
    built = df.select("stock_id", "trade_date").distinct()
    loss = {str(r["trade_date"]): (r["loss"], r["changed"]) for r in frames.next_frame_loss_persistence(_cells(df), built).collect()}
    pdf = df.orderBy("trade_date", "slot").toPandas()
    for day, grp in pdf.groupby("trade_date"):
        x = np.stack(grp["pixels"].to_numpy())
        d = x[1:] - x[:-1]
        expect = np.where(np.abs(d) < 1, 0.5 * d * d, np.abs(d) - 0.5).mean()
        assert loss[str(day)][0] == pytest.approx(expect, rel=1e-6)
        assert loss[str(day)][1] == int((d != 0).sum())


def test_smooth_l1_on_known_errors(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (-1.0,), (3.0,)], "d double")
    assert [r[0] for r in df.select(frames.smooth_l1("d")).collect()] == [0.0, 0.125, 0.5, 2.5]


def test_loss_of_given_forecasts(spark):
    day = "stock_id string, trade_date string, slot int, channel int, y int, x int, pixel double"
    dated = lambda df: df.withColumn("trade_date", F.col("trade_date").cast("date"))
    cells = dated(spark.createDataFrame([("600000", "2024-01-02", 5, 0, 1, 1, 0.5), ("600000", "2024-01-03", 5, 0, 1, 1, 0.5)], day))
    # Made-up forecasts: a good one twice, the later counts; one outside the frame; one that isn't a number.
    rows = [(1, "600000", "2024-01-02", 4, 0, 1, 1, 0.1), (2, "600000", "2024-01-02", 4, 0, 1, 1, 0.25),
            (3, "600000", "2024-01-02", 4, 0, 32, 1, 0.9), (4, "600000", "2024-01-03", 4, 0, 1, 1, float("nan"))]
    given = dated(spark.createDataFrame(rows, "forecast_id bigint, " + day))
    by_slot = {r["slot"]: r for r in frames.next_frame_loss_by_slot(cells, cells, given).collect()}
    assert len(by_slot) == 238 and {r["stock_days"] for r in by_slot.values()} == {1}
    assert by_slot[4]["model_loss"] == pytest.approx(0.5 * 0.25**2 / 2048) and by_slot[5]["model_loss"] == 0
    assert by_slot[4]["persistence_loss"] == by_slot[5]["persistence_loss"] == pytest.approx(0.5 * 0.5**2 / 2048)


def test_slot_embedding_add_matches_numpy_layer_norm(spark):
    rng = np.random.default_rng(7)
    z = rng.normal(size=(3, 4096)).astype(np.float32)
    vec = rng.normal(size=(2, 4096)).astype(np.float32)
    emb = spark.createDataFrame(
        [("600000", i, z[i].tolist()) for i in range(3)], "stock_id string, slot int, z array<float>"
    ).withColumn("trade_date", F.lit("2024-01-02").cast("date"))
    emb = emb.withColumn("slot", F.col("slot") % 2)
    table = spark.createDataFrame([(i, vec[i].tolist()) for i in range(2)], "slot int, vec array<float>")
    got = sorted(frames.slot_embedding_add(emb, table, alpha=0.1).collect(), key=lambda r: r["z"][0])
    s = 0.1 * z.astype(np.float64) + vec[[0, 1, 0]].astype(np.float64)
    expect = (s - s.mean(axis=1, keepdims=True)) / np.sqrt(s.var(axis=1, keepdims=True) + 1e-5)
    expect = sorted(expect, key=lambda v: v[0])
    for row, e in zip(got, expect):
        assert np.allclose(np.array(row["z"]), e, atol=1e-4)


def test_extents_of_filled_and_empty_slots(spark):
    from tickgrid.operators.views import difference_extent

    dated = lambda df: df.withColumn("trade_date", F.col("trade_date").cast("date"))
    rows = [("a", "2024-01-02", 5, 0, 1, 1, 0.5), ("a", "2024-01-02", 5, 1, 1, 1, 0.75), ("a", "2024-01-02", 7, 0, 1, 1, 0.125), ("a", "2024-01-02", 7, 1, 2, 1, 0.5)]
    cells = dated(spark.createDataFrame(rows, "stock_id string, trade_date string, slot int, channel int, y int, x int, pixel double"))
    built = dated(spark.createDataFrame([("a", "2024-01-02"), ("b", "2024-01-02")], "stock_id string, trade_date string"))
    df = difference_extent(cells, built)
    # Slots are no part of what is dealt out, so empty ones are never moved.
    dealt = [x.split(")")[0] for x in df._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1:]]
    assert dealt and not any("slot" in x for x in dealt)
    got = {(r["stock_id"], r["slot"]): r["extent"] for r in df.collect()}
    assert len(got) == df.count() == 2 * 240 and {s for _, s in got} == {None, *range(239)}
    assert {k: v for k, v in got.items() if v} == {("a", 5): 0.25, ("a", 7): 0.5, ("a", None): pytest.approx(0.5 / 239)}
