"""Comparisons of forecasters on small data, against NumPy where a result can be stated."""

import numpy as np
import pytest
from panelcast.operators.linear import fit_linear_by_key
from panelcast.plans import  panel


def test_sequences_are_oldest_first(spark, data_root):
    features = panel.model_features(spark, f"{data_root}/sf0.001").where("country_id < 0.02").toPandas()
    features = features.sort_values(["split", "country", "time", *panel.FEATURES])
    want = {}
    for key, group in features.groupby(["split", "country"]):
        x = group[panel.FEATURES].to_numpy()
        want |= {(*key, t): x[i - 3:i] for i, t in enumerate(group["time"]) if i >= 3}
    frame = spark.createDataFrame(features)
    got = panel.sequence_dataset_of(frame, 3).collect()
    assert len(got) == len(want) > 0
    assert all(np.array_equal(r["features"], want[r["split"], r["country"], r["time"]]) for r in got)


def test_linear_models_match_least_squares(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for key, n in (("many", 500), ("few", 12), ("one", 1)):
        x = np.c_[rng.random((n, 2)), np.full(n, 0.3)]
        y = x @ [0.5, -0.2, 3] + 0.1 + rng.normal(0, 0.01, n)
        rows += [(key, *map(float, r), float(v)) for r, v in zip(x, y)]
        centred = x - x.mean(0)
        w = np.linalg.solve(centred.T @ centred / n + 1e-6 * np.eye(3), centred.T @ (y - y.mean()) / n)
        want[key] = [*w, y.mean() - x.mean(0) @ w]
    samples = spark.createDataFrame(rows, "country string, a double, b double, c double, label double").repartition(4)
    got = {r["country"]: [*r["weights"], r["intercept"]] for r in
           fit_linear_by_key(samples, "country", ["a", "b", "c"], "label").collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], atol=1e-7) for k in got)
    # Other keys' rows make no difference.
    alone = fit_linear_by_key(samples.where("country = 'few'"), "country", ["a", "b", "c"], "label").first()
    assert np.allclose([*alone["weights"], alone["intercept"]], got["few"], atol=1e-9)
