"""Each query with a DuckDB statement of its result must match it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickgrid.plans import queries
from tickgrid.plans.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["heatmap_cells", "tick_quality_counts", "file_status", "out_of_session_minutes",
                                  "load_prev_closes", "trade_frequency_profile", "data_quality_report",
                                  "daily_buy_sell_imbalance", "active_slots_per_day", "status_by_date",
                                  "busiest_cells_top_k", "out_of_session_by_stock_day", "board_daily_activity",
                                  "volume_bin_profile", "find_stale_heatmaps", "next_frame_loss_by_slot",
                                  "pref_coverage_by_date", "pixel_value_histogram", "buy_sell_difference_mean"])
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same(df, odd, ORACLE_SQL[name])
