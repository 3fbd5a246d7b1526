"""Yearly releases last: reruns keep them, later deliveries leave them, and stopped runs show none half done."""

import datetime as dt

import pytest

from panelcast.plans import releases, series
from panelcast.plans.releases import publish_releases, read_release
from panelcast.session import file_names
from panelcast.sources.tables import SCHEMAS


def deliveries(spark, rows):
    # Made up for the test: (month, anomaly, year of loading), all of one territory in 2000.
    return spark.createDataFrame([("Alba.csv", 2000, month, value, None, None, None, None, dt.datetime(loaded, 5, 1))
                                  for month, value, loaded in rows], SCHEMAS["anomaly_series"])


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame([("Alba",)], "country string")


def months(spark, path, release):
    return {r["month"]: r["monthly"] for r in read_release(spark, path, release).collect()}


def folders(spark, path):
    return sorted(file_names(spark, f"{path}/data"))


FIRST = [(1, 0.1, 2023), (2, 0.2, 2023), (2, 0.2, 2023)]
SECOND = [(2, 0.5, 2025), (3, 0.3, 2025)]


def test_releases_last(spark, tmp_path, manifest):
    path = str(tmp_path / "series")
    assert publish_releases(deliveries(spark, FIRST), manifest, path) == [2023]
    first = folders(spark, path)
    assert publish_releases(deliveries(spark, FIRST + SECOND), manifest, path) == [2023, 2025]
    assert months(spark, path, 2023) == {1: 0.1, 2: 0.2}
    assert months(spark, path, 2025) == {1: 0.1, 2: 0.5, 3: 0.3}
    both = folders(spark, path)
    assert len(both) == 2 and set(first) < set(both)
    publish_releases(deliveries(spark, SECOND + FIRST), manifest, path)
    assert folders(spark, path) == both
    with pytest.raises(LookupError):
        read_release(spark, path, 2024)


def test_a_stopped_run_shows_only_whole_releases(spark, tmp_path, manifest, monkeypatch):
    path = str(tmp_path / "series")
    publish_releases(deliveries(spark, FIRST), manifest, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(releases, "write_small_file", stop)
        with pytest.raises(KeyboardInterrupt):
            publish_releases(deliveries(spark, FIRST + SECOND), manifest, path)
    assert months(spark, path, 2023) == {1: 0.1, 2: 0.2}
    with pytest.raises(LookupError):
        read_release(spark, path, 2025)
    publish_releases(deliveries(spark, FIRST + SECOND), manifest, path)
    assert months(spark, path, 2025) == {1: 0.1, 2: 0.5, 3: 0.3}


def test_a_release_is_not_merged_with_the_one_before(spark, tmp_path, manifest, monkeypatch):
    path = str(tmp_path / "series")

    def reread(*_):
        raise AssertionError("an earlier release was read again")

    with monkeypatch.context() as patched:
        patched.setattr(releases, "read_release", reread)
        publish_releases(deliveries(spark, FIRST + SECOND), manifest, path)
    assert months(spark, path, 2025) == {1: 0.1, 2: 0.5, 3: 0.3}


def test_the_last_release_is_the_current_series(spark, data_root, tmp_path):
    data_dir, path = f"{data_root}/sf0.001", str(tmp_path / "series")
    last = max(r["release"] for r in releases.series_releases(spark, data_dir, path).collect())
    columns = ["country", "year", "month", "monthly", "annual", "loaded_at"]
    assert (sorted(map(repr, read_release(spark, path, last).select(columns).collect()))
            == sorted(map(repr, series.series_ingest(spark, data_dir).select(columns).collect())))


def test_counts_come_with_the_releases(spark, tmp_path):
    # Made up for the test: a repeated row, a value that becomes null, one sent again unchanged, and rows that don't count.
    rows = deliveries(spark, [*FIRST, (13, 9.0, 2023), (1, 0.1, 2025), (2, None, 2025), (3, 0.3, 2025)])
    stray = spark.createDataFrame([(None, 2000, 1, 9.0, None, None, None, None, dt.datetime(2024, 5, 1)),
                                   ("Alba.csv", None, 1, 9.0, None, None, None, None, dt.datetime(2024, 5, 1))], rows.schema)
    rows.union(stray).write.parquet(str(tmp_path / "anomaly_series.parquet"))
    spark.createDataFrame([(1, "Alba", None, 9.5, None), (2, "Bodo", None, None, None)],
                          SCHEMAS["territory_manifest"]).write.parquet(str(tmp_path / "territory_manifest.parquet"))
    counts = releases.series_releases(spark, str(tmp_path), str(tmp_path / "series"))
    assert sorted(map(tuple, counts.collect())) == [(2023, 2, 2, 0), (2025, 3, 1, 1)]
    # Nothing is left to compute from the history.
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
