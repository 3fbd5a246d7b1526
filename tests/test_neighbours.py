"""The grid search for neighbours against comparing all pairs."""

import numpy as np
import pytest

from panelcast.operators.neighbours import nearest_places


def all_pairs(places, count):
    out = set()
    for name, lat, lon in places:
        a, b = np.radians([lat, lon])
        others = []
        for other, olat, olon in places:
            c, d = np.radians([olat, olon])
            far = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
            if other != name:
                others.append((round(float(far), 15), other))
        out |= {(name, other) for _, other in sorted(others)[:count]}
    return out


@pytest.mark.parametrize("number", [1, 5, 400])
def test_neighbours_match_all_pairs(spark, number):
    rng = np.random.default_rng(number)
    # A crowd at one spot, a dense cluster, both poles and both sides of the date line beside places all over.
    places = [(f"spot{i:02}", 10.0, 20.0) for i in range(number // 10)]
    places += [(f"town{i}", 48 + float(a), 2 + float(b)) for i, (a, b) in enumerate(rng.uniform(0, 0.01, (number // 2, 2)))]
    places += [("north", 90.0, 0.0), ("south", -90.0, 50.0), ("west", 0.0, -179.9), ("east", 0.0, 179.9)][:number]
    places += [(f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.uniform((-80, -180), (80, 180), (number // 2, 2)))]
    df = spark.createDataFrame(places, "country string, latitude double, longitude double")
    got = nearest_places(df, df, 10).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_pairs(places, 10)


def test_nobody_has_no_neighbours(spark):
    none = spark.createDataFrame([], "country string, latitude double, longitude double")
    assert nearest_places(none, none, 10).isEmpty()
