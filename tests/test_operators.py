"""Small exact cases for the reusable operators and column functions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import columns as C
from panelcast.functions.lstm import Shape, init_params, mae_and_gradient, predict
from panelcast.operators import cleaning, joins, reshape, scaling, timeseries


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_unpivot_keeps_null_cells(spark):
    df = spark.createDataFrame([("A", 1.0, None)], "country string, y1960 double, y1961 double")
    out = reshape.unpivot_years(df, ["country"], ["y1960", "y1961"], "gdp")
    assert rows(out, "year") == [("A", 1960, 1.0), ("A", 1961, None)]


def test_truncate_only_complete_columns(spark):
    full = spark.createDataFrame([(1.9,), (-1.9,)], "v double")
    assert sorted(r[0] for r in cleaning.truncate_if_complete(full, ["v"]).collect()) == [-1.0, 1.0]
    gap = spark.createDataFrame([(1.9,), (None,)], "v double")
    assert sorted((r[0] is None, r[0]) for r in cleaning.truncate_if_complete(gap, ["v"]).collect()) == \
        [(False, 1.9), (True, None)]


def test_time_split(spark):
    df = spark.createDataFrame([(2000,), (2001,), (2016,), (2017,), (None,)], "year int")
    got = [r[0] for r in df.select(C.time_split("year")).collect()]
    assert got == ["train", "validation", "validation", "test", None]


def test_indicator_join_multiplies_repeated_right_keys(spark):
    left = spark.createDataFrame([("A", 2000)], "country string, year int")
    right = spark.createDataFrame([("A", 2000, 1.0), ("A", 2000, 2.0)], "country string, year int, v double")
    assert joins.indicator_join(left, right, ["country", "year"]).count() == 2


def test_null_keys_never_match(spark):
    left = spark.createDataFrame([(None, 1)], "country string, a int")
    right = spark.createDataFrame([(None, 2)], "country string, b int")
    assert rows(joins.dimension_join(left, [right])) == [(None, 1, None)]


def test_cogroup_lists_with_empty_sides(spark):
    a = spark.createDataFrame([("A", 1.0), ("A", None)], "k string, v double")
    b = spark.createDataFrame([("B", 5.0)], "k string, w double")
    out = joins.cogroup_by_key({"left": a, "right": b}, ["k"], {"left": "v", "right": "w"})
    got = {r["k"]: (sorted(r["left"], key=lambda x: (x is None, x)), r["right"]) for r in out.collect()}
    assert got == {"A": ([1.0, None], []), "B": ([], [5.0])}


def test_first_match_overwrites_even_with_null(spark):
    left = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    right = spark.createDataFrame([("A", 1, None), ("A", 2, 9.0)], "k string, ord int, v double")
    out = joins.first_match_left_join(left, right, ["k"], ["ord"])
    assert rows(out.select("k", "v", "ord", "matched"), "k") == [("A", 9.0, 2, True), ("B", 2.0, None, False)]
    # The first match by "ord" ascending would be the row with ord=1; order_by picks the greatest,
    # so ordering by a descending key gives the other row.
    right2 = right.withColumn("neg", -F.col("ord"))
    out2 = joins.first_match_left_join(left, right2, ["k"], ["neg"])
    assert rows(out2.select("k", "v", "ord"), "k") == [("A", None, 1), ("B", 2.0, None)]


def test_fill_group_min_and_idempotence(spark):
    df = spark.createDataFrame([("A", 1, 5.0), ("A", 2, None), ("A", 3, 3.0), ("B", 1, None)],
                               "k string, i int, v double")
    once = cleaning.fill_group_min(df, ["k"], ["v"])
    assert rows(once, "k", "i") == [("A", 1, 5.0), ("A", 2, 3.0), ("A", 3, 3.0), ("B", 1, None)]
    assert rows(cleaning.fill_group_min(once, ["k"], ["v"]), "k", "i") == rows(once, "k", "i")


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("k", 1, None, 1.0), ("k", 1, 2.0, 0.0), ("k", 0, 9.0, 9.0)],
                               "key string, t int, monthly double, other double")
    out = cleaning.latest_per_key(df, ["key"], ["t", "monthly"])
    assert rows(out) == [("k", 1, 2.0, 0.0)]


def test_supervised_frame_per_entity(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 3.0), ("B", 1, 10.0), ("B", 2, 20.0)],
                               "k string, t int, v double")
    per_entity = timeseries.supervised_frame(df, ["v"], ["k"], ["t"])
    assert sorted(rows(per_entity)) == [(1.0, 2.0), (2.0, 3.0), (10.0, 20.0)]
    stacked = timeseries.supervised_frame(df, ["v"], [], ["k", "t"])
    assert sorted(rows(stacked)) == [(1.0, 2.0), (2.0, 3.0), (3.0, 10.0), (10.0, 20.0)]


def test_supervised_frame_two_in_two_out(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 6)], "t int, v double")
    out = timeseries.supervised_frame(df, ["v"], [], ["t"], n_in=2, n_out=2)
    assert sorted(rows(out)) == [(1.0, 2.0, 3.0, 4.0), (2.0, 3.0, 4.0, 5.0)]


def test_entity_ordinal_is_a_permutation(spark):
    n = 1000
    df = spark.range(n).select((F.col("id") * 7919 % 100003).alias("line_no")).repartition(7)
    out = timeseries.entity_ordinal(df, "line_no", partitions=5)
    got = sorted((r["line_no"], r["country_id"]) for r in out.collect())
    assert [i for _, i in got] == list(range(1, n + 1))


def test_entity_ordinal_keeps_every_row_of_a_large_manifest(spark):
    # With adaptive coalescing on and the default number of partitions, as in production.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        wide = spark.range(200_000).select(
            (F.col("id") * 7919 % 1_000_003).alias("line_no"), F.repeat(F.lit("name "), 8).alias("country"),
            F.lit("region").alias("region"), F.rand(1).alias("baseline"), F.lit("2.5 ± 0.3").alias("warming"))
        out = timeseries.entity_ordinal(wide, "line_no")
        lines = [r[0] for r in out.orderBy("country_id").select("line_no", "country_id").collect()]
        ids = out.agg(F.count("*"), F.countDistinct("country_id"), F.min("country_id"), F.max("country_id")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(ids) == (200_000, 200_000, 1, 200_000)
    assert lines == sorted(lines)


def test_entity_ordinal_follows_position_not_name(spark):
    manifest = spark.createDataFrame([(1, "C"), (2, "A"), (5, "B")], "line_no long, country string")
    out = timeseries.entity_ordinal(manifest, "line_no")
    assert rows(out.select("country", "country_id"), "country_id") == [("C", 1), ("A", 2), ("B", 3)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(-0.5, 14.02, 33.93911, 67.709953)], "a double, base double, lat double, lon double")
    r = df.select(C.scale_fixed_range(F.col("a") + F.col("base")).alias("s"),
                  *[c.alias(n) for c, n in zip(C.sphere_xyz("lat", "lon", False), "xyz")],
                  *[c.alias(n + "r") for c, n in zip(C.sphere_xyz("lat", "lon", True), "xyz")]).first()
    assert r["s"] == pytest.approx(0.621714, abs=1e-6)
    assert (r["x"], r["y"], r["z"]) == pytest.approx((0.432798, 0.901820, 0.789870), abs=1e-6)
    assert (r["xr"], r["yr"], r["zr"]) == pytest.approx((0.657338, 0.883819, 0.779156), abs=1e-6)
    vals = spark.createDataFrame([(-30.0,), (5.0,), (40.0,), (47.0,)], "t double")
    assert [r[0] for r in vals.select(C.scale_fixed_range("t")).collect()] == pytest.approx([0, 0.5, 1, 1.1])


def test_month_start_and_bad_month(spark):
    df = spark.createDataFrame([(2000, 2)], "year int, month int")
    assert df.select(C.month_start()).first()[0] == dt.date(2000, 2, 1)
    bad = spark.createDataFrame([(2000, 13)], "year int, month int")
    with pytest.raises(Exception):
        bad.select(C.month_start()).collect()


def test_warming_parse(spark):
    df = spark.createDataFrame([(" 2.54 ± 0.30 ",), ("-1±2",), ("",), (None,), ("2.5 +- 0.3",), ("3. ± 1",)],
                               "warming string")
    rate, unc, ok = C.warming_parts("warming")
    got = [tuple(r) for r in df.select(rate, unc, ok).collect()]
    assert got == [(2.54, 0.30, True), (-1.0, 2.0, True), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False)]


def test_territory_of_file(spark):
    df = spark.createDataFrame([("A.csv",), ("B",), ("C.csv.csv",), ("D.CSV",)], "f string")
    assert [r[0] for r in df.select(C.territory_of_file("f")).collect()] == ["A", "B", "C.csv", "D.CSV"]


@pytest.mark.parametrize("steps", [1, 3])
def test_lstm_gradient_matches_finite_differences(steps):
    shape = Shape(8, 5, steps)
    rng = np.random.default_rng(1)
    theta = init_params(shape, 3) + rng.normal(0, 0.1, shape.count)
    x, y = rng.normal(size=(16, shape.width)), rng.normal(size=16)
    _, grad = mae_and_gradient(theta, x, y, shape)
    eps = 1e-6
    for i in rng.choice(shape.count, 25 * steps, replace=False):
        up, down = theta.copy(), theta.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (mae_and_gradient(up, x, y, shape)[0] - mae_and_gradient(down, x, y, shape)[0]) / (2 * eps)
        assert grad[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


@pytest.mark.parametrize("steps", [1, 3])
def test_weights_side_by_side_learn_like_weights_alone(steps):
    rng, shape = np.random.default_rng(1), Shape(4, 5, steps)
    theta = rng.normal(0, 0.3, (3, shape.count))
    x, y = rng.random((3, 6, shape.width)), rng.random((3, 6))
    loss, grad = mae_and_gradient(theta, x, y, shape)
    for i in range(3):
        alone, slope = mae_and_gradient(theta[i], x[i], y[i], shape)
        assert loss[i] == pytest.approx(alone) and np.allclose(grad[i], slope)


def test_minibatches_keep_every_row():
    from panelcast.functions.lstm import MiniBatcher
    batcher, rows = MiniBatcher(4, 2, lanes=3), np.arange(62, dtype=np.float32).reshape(31, 2)
    got = [b for part in (rows[:17], rows[17:]) for b in batcher.feed(part, part[:, 0])] + list(batcher.flush())
    assert [y.shape for _, y in got] == [(3, 4), (3, 4), (1, 4), (1, 3)]
    assert np.array_equal(np.concatenate([x.reshape(-1, 2) for x, _ in got]), rows)


def test_lstm_parameter_count():
    assert Shape(8, 50).count == 1401
    assert predict(init_params(Shape(8, 50), 0), np.zeros((3, 8)), Shape(8, 50)).tolist() == [0.0, 0.0, 0.0]


def test_sort_rows_nulls_last(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("Å", 4)], "c string, i int")
    assert [r[0] for r in reshape.sort_rows(df, ["c"]).collect()] == ["a", "b", "Å", None]


def test_union_all_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, i int")
    c = spark.createDataFrame([(3,)], "i int")
    assert sorted(rows(reshape.union_all([a, b, c]))) == [(1, "x"), (2, "y"), (3, None)]


def test_feature_arrays(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0, 3.0)], "k string, a double, b double, y double")
    out = reshape.sequence_features(reshape.feature_label_split(df, ["k"], ["a", "b"], "y"))
    assert rows(out) == [("A", [[1.0, 2.0]], 3.0)]
    assert not math.isnan(out.first()["label"])


def test_rename_project_constants_and_casts(spark):
    df = spark.createDataFrame([("A", "1960", 1.0)], "country string, Year string, value double")
    renamed = reshape.rename_columns(df, {"Year": "year"})
    assert renamed.columns == ["country", "year", "value"]
    assert reshape.rename_columns(df, ["c", "y", "v"]).columns == ["c", "y", "v"]
    with pytest.raises(ValueError):
        reshape.rename_columns(df, {"missing": "x"})
    assert reshape.project_columns(renamed, keep=["value", "country"]).columns == ["value", "country"]
    assert reshape.project_columns(renamed, drop=["value"]).columns == ["country", "year"]
    with pytest.raises(ValueError):
        reshape.project_columns(renamed, drop=["nope"])
    with_day = reshape.add_constants(renamed, {"day": 1})
    assert with_day.first()["day"] == 1
    typed = reshape.cast_keys(renamed, {"year": "int"})
    assert typed.first()["year"] == 1960
    bad = spark.createDataFrame([("A", "19x0")], "country string, year string")
    with pytest.raises(Exception):
        reshape.cast_keys(bad, {"year": "int"}).collect()


def test_lags_leads_and_drop_incomplete(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, None)], "k string, t int, v double")
    lagged = timeseries.lead_targets(timeseries.lag_features(df, ["v"], 2, ["k"], ["t"]), ["v"], 2, ["k"], ["t"])
    assert rows(lagged.select("t", "v_lag2", "v_lag1", "v", "v_lead1"), "t") == [
        (1, None, None, 1.0, 2.0), (2, None, 1.0, 2.0, None), (3, 1.0, 2.0, None, None)]
    assert cleaning.drop_incomplete(df).count() == 2
    assert cleaning.drop_incomplete(df, ["t"]).count() == 3


def test_unscale_round_trip(spark):
    df = spark.createDataFrame([(13.52,)], "t double")
    r = df.select(C.unscale_fixed_range(C.scale_fixed_range("t"))).first()[0]
    assert r == pytest.approx(13.52)


def test_scale_by_constant(spark):
    df = spark.createDataFrame([(117, 7_900_000_000.0, None)], "country_id int, population double, area double")
    out = scaling.scale_by_constant(df, {"country_id": 234, "population": 7_900_000_000, "area": 196_939_900})
    assert rows(out) == [(0.5, 1.0, None)]
    assert dict(out.dtypes)["country_id"] == "double"
    with pytest.raises(ValueError):
        scaling.scale_by_constant(df, {"missing": 2})


def test_sphere_embedding_matches_numpy(spark):
    points = [(0.0, 0.0), (90.0, 0.0), (-45.5, 170.25), (None, 10.0)]
    df = spark.createDataFrame(points, "latitude double, longitude double")
    for to_radians in (False, True):
        got = {(r["latitude"], r["longitude"]): (r["x"], r["y"], r["z"])
               for r in scaling.sphere_embedding(df, to_radians=to_radians).collect()}
        for lat, lon in points:
            if lat is None:
                assert got[(lat, lon)] == (None, None, None)
                continue
            la, lo = (np.radians(lat), np.radians(lon)) if to_radians else (lat, lon)
            want = ((np.cos(la) * np.cos(lo) + 1) / 2, (np.cos(la) * np.sin(lo) + 1) / 2, (np.sin(la) + 1) / 2)
            assert np.allclose(got[(lat, lon)], want, rtol=1e-12, atol=1e-12)


def test_anomaly_to_absolute(spark):
    series = spark.createDataFrame(
        [("A", 1.0, None), ("A", -0.5, 0.25), ("B", 2.0, 1.0), ("C", 1.0, 1.0)],
        "country string, monthly double, annual double")
    # B has a null baseline; C has none at all.
    baselines = spark.createDataFrame([("A", 10.0), ("B", None)], "country string, baseline double")
    out = scaling.anomaly_to_absolute(series, baselines, "country", ["monthly", "annual"])
    assert out.columns == ["country", "monthly", "annual"]
    assert sorted(rows(out), key=repr) == sorted([("A", 11.0, None), ("A", 9.5, 10.25), ("B", None, None)], key=repr)


def test_dense_rank_of_a_group_over_many_partitions(spark):
    from panelcast.operators.timeseries import dense_rank_within
    rows = [(None if i % 10 == 0 else i % 3 // 2, float(i * 7919 % 1500)) for i in range(4000)]
    got = dense_rank_within(spark.createDataFrame(rows, "g int, v double").repartition(7), "g", "v").collect()
    levels = {g: sorted({v for h, v in rows if h == g}, reverse=True) for g in (None, 0, 1)}
    assert len(got) == len(rows)
    assert all(levels[r["g"]][r["rank"] - 1] == r["v"] for r in got)
