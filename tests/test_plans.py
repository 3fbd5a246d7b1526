"""Plan checks: filters reach the scan, and no Python runs outside the jobs that need it."""

import os

from panelcast.plans import climate, indicators, panel, series


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filters_are_pushed_to_the_scan(spark, data_root):
    df = series.absolute_temperatures(spark, os.path.join(data_root, "sf0.001"))
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(month), IsNotNull(year)" in text


def test_revisions_read_the_series_once(spark, data_root):
    assert _plan(series.revision_diff(spark, os.path.join(data_root, "sf0.001"))).count("FileScan") == 1


def test_core_jobs_run_without_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    from panelcast.sources.tables import ClimateTables
    frames = [panel.one_step_dataset_of(panel.model_features_of(panel.monthly_panel_of(ClimateTables(spark, d)))),
              climate.moving_average_check(spark, d), indicators.gdp_growth(spark, d),
              series.revision_diff(spark, d)]
    for df in frames:
        text = _plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_territory_windows_are_partitioned(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = _plan(climate.moving_average_check(spark, d))
    assert "Window" in text and "SinglePartition" not in text


def test_series_rows_are_shuffled_once_for_the_panel(spark, data_root):
    from panelcast.sources.tables import ClimateTables
    tables = ClimateTables(spark, os.path.join(data_root, "sf0.001"))
    current = series.current_series(tables.anomaly_series, tables.territory_manifest, with_deliveries=True)
    for df in (current, panel.monthly_panel_of(tables)):
        above, selection = _plan(df).split("max(struct(loaded_at", 1)
        assert "Exchange" not in above
        assert selection[:selection.index("anomaly_series.parquet")].count("Exchange") == 1
