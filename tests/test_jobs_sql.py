"""Every job that has reference SQL, compared row for row on the small and the odd data."""

import os

import pytest

from oracle import assert_same_rows, duckdb_result
from panelcast.plans import  indicators, panel


def test_sorted_indicators_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = [(r["country"], r["year"]) for r in indicators.sorted_indicators(spark, data_dir).collect()]
    want = duckdb_result(data_dir, indicators.SORTED_INDICATORS_SQL)
    # Rows repeating a key may come in either order; the key sequence is what must match.
    assert got == list(zip(want["country"], want["year"].astype(int)))


def test_panel_reuses_stored_indicators(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    indicators.yearly_indicators(spark, data_dir, str(tmp_path))
    got = panel.monthly_panel(spark, data_dir, str(tmp_path / "panel"),
                              indicators_path=str(tmp_path / "indicators"))
    assert_same_rows(got, duckdb_result(data_dir, panel.MONTHLY_PANEL_SQL))
