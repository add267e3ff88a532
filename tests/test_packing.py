"""Packed images: what they hold, and that operators move them instead of filled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickgrid.operators import frames, packing


def made_up(spark):
    cells = spark.sql("""SELECT '600000' AS stock_id, date_add(DATE'2024-01-01', CAST(id % 2 AS INT)) AS trade_date, CAST(id % 7 AS INT) AS slot,
                         CAST(id % 2 AS INT) AS channel, CAST(id % 31 AS INT) AS y, CAST(id % 29 AS INT) AS x, id / 100 AS pixel FROM range(1, 90)""")
    return cells, cells.select("stock_id", "trade_date").distinct()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return sorted(df.collect(), key=lambda r: (r["trade_date"], r["slot"]))


def test_images_of_any_size_come_back(spark):
    images = pa.array([[0.0, 0.5, 0.0], [], [0.0], [1.0, float("nan")]], pa.list_(pa.float32()))
    packed = packing.pack(images)
    assert packed.field("cells").value_lengths().to_pylist() == [1, 0, 0, 2]
    assert str(packing.fill(packed).to_pylist()) == str(images.to_pylist())


def test_frames_are_filled_in_batches(spark):
    assert "flatten(transform" not in plan(frames.heatmap_frames(*made_up(spark)))


def test_frames_are_standardised_in_batches(spark):
    assert "lambda" not in plan(frames.frame_standardize(spark.createDataFrame([], "stock_id string, trade_date date, slot int, pixels array<float>")))


def test_slot_means_read_the_frames_once(spark):
    given = spark.createDataFrame([("600000", 0, [0.0, 1.0]), ("600001", 0, [0.0, 0.0]), ("600000", 1, [0.5, 0.0])], "stock_id string, slot int, pixels array<float>")
    means = frames.slot_means(given)
    assert {r["slot"]: r["vec"] for r in means.collect()} == {0: [0.0, 0.5], 1: [0.5, 0.0]}
    assert means._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_pairs_of_packed_frames(spark):
    cells, built = made_up(spark)
    packed = frames.next_frame_pairs(frames.heatmap_frames(cells, built, packed=True))
    assert rows(packed) == rows(frames.next_frame_pairs(frames.heatmap_frames(cells, built)))
    assert packed.count() == 2 * 238


def test_sequences_of_packed_frames(spark):
    cells, built = made_up(spark)
    found = frames.frame_sequences(frames.heatmap_frames(cells, built, packed=True)).orderBy("trade_date").collect()
    assert [(r["steps"], r["valid"]) for r in found] == [(239, True)] * 2
    dense = np.array([r["pixels"] for r in rows(frames.heatmap_frames(cells, built))])
    assert np.array_equal(np.concatenate([r["frames"] for r in found]), dense)


def test_scaling_packed_frames(spark):
    cells, built = made_up(spark)
    dense, packed = (frames.heatmap_frames(cells, built, packed=p) for p in (False, True))
    assert rows(frames.frame_standardize(packed)) == rows(frames.frame_standardize(dense))
    added = [frames.slot_embedding_add(f, frames.slot_means(f)) for f in (packed, dense.withColumn("z", F.col("pixels")))]
    assert np.allclose(*([r["z"] for r in rows(a)] for a in added), atol=1e-5)


def test_a_stock_day_moves_as_one_row(spark):
    cells, built = made_up(spark)
    days = frames.heatmap_frames(cells, built, packed=True)
    assert days.count() == 2 and days.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = plan(frames.next_frame_pairs(days))
    assert "Window" not in pairs and "explode" not in pairs
    assert "Join" not in plan(frames.slot_embedding_add(days.checkpoint(), frames.slot_means(days)))
    assert frames.slot_embedding_add(days.limit(0), frames.slot_means(days.limit(0))).isEmpty()


def test_days_stay_dealt_out_when_their_keys_were_shuffled_before(spark):
    files = spark.sql("SELECT CAST(600000 + id AS STRING) AS stock_id, date_add(DATE'2024-01-01', CAST(id % 5 AS INT)) AS trade_date FROM range(64)")
    # A window over the same keys, as the one that finds the file that counts; the cells keep its partitions.
    built = files.withColumn("n", F.count("*").over(Window.partitionBy("stock_id", "trade_date"))).where("n = 1")
    cells = built.selectExpr("stock_id", "trade_date", "5 AS slot", "0 AS channel", "1 AS y", "2 AS x", "0.5D AS pixel")
    days = frames.heatmap_frames(cells, built, packed=True)
    found = days.select("packed", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 64 and len({r["task"] for r in found}) > 4


def test_frames_of_pairs_are_filled_once(spark):
    days = spark.sql("SELECT 'a' AS stock_id, DATE'2024-01-02' AS trade_date, 3 AS steps, named_struct('size', 6, 'cells', array(named_struct('at', 1, 'v', 1F), named_struct('at', 4, 'v', 2F))) AS packed")
    pairs = frames.next_frame_pairs(days)
    filled = [x for x in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInArrow" in x]
    assert len(filled) == 1 and "next_pixels" not in filled[0]
    assert sorted((r["slot"], r["pixels"], r["next_pixels"]) for r in pairs.collect()) == [(0, [0, 1], [0, 0]), (1, [0, 0], [2, 0])]
    one = days.selectExpr("stock_id", "trade_date", "1 AS steps", "packed")
    assert frames.next_frame_pairs(one).count() == 0
