"""Boosted trees and ordered category codes against plain versions, on rows made here."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinrisk.modeling.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from clinrisk.operators.category_codes import category_statistics, codes_of_new, ordered_codes

SCHEMA = "_id string, features array<double>, label int"


def made_rows(n=300, seed=1):
    """The label follows the second feature, and the first being missing."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 3)), 1)
    x[rng.random(n) < 0.3, 0] = np.nan
    label = np.where((x[:, 1] > 0.3) ^ np.isnan(x[:, 0]), 1, rng.choice([0, 2, -1], n))
    return [(f"r{i}", v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, label))]


def plain_first_split(rows, s):
    """The loss's best second-order drop over all features, cuts and missing sides."""
    x, y = np.array([r[1] for r in rows]), np.array([r[2] == 1 for r in rows], float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    g, h = share - y, np.full(len(y), share * (1 - share))

    def value(rows_):
        return g[rows_].sum() ** 2 / (h[rows_].sum() + s.l2)

    best = (0, None)
    for j in range(x.shape[1]):
        held = np.unique(x[~np.isnan(x[:, j]), j])
        for cut in [*((held[1:] + held[:-1]) / 2), np.inf]:
            for missing_left in (True, False):
                left = np.where(np.isnan(x[:, j]), missing_left, x[:, j] <= cut)
                if min(h[left].sum(), h[~left].sum()) >= s.least_curvature:
                    gain = value(left) + value(~left) - value(slice(None))
                    best = max(best, (gain, (j, cut, missing_left, -g[left].sum() / (h[left].sum() + s.l2))), key=lambda b: b[0])
    return best[1]


def test_first_split_is_the_best_of_all(spark):
    rows, s = made_rows(), BoostingSettings(rounds=1, max_depth=1, learning_rate=1.0, cuts=200)
    model = fit_boosted_trees(spark.createDataFrame(rows, SCHEMA), s)
    feature, cut, missing_left, leaf = plain_first_split(rows, s)
    held = {name: values[0] for name, values in model.nodes.items()}
    assert (held["feature"][0], held["threshold"][0]) == (feature, pytest.approx(cut))
    assert bool(held["missing_left"][0]) == missing_left and held["value"][1] == pytest.approx(leaf, abs=1e-4)


def test_model_learns_missing_values_and_ignores_row_order(spark, scratch):
    rows, s = made_rows(), BoostingSettings(rounds=12, max_depth=3)
    train = spark.createDataFrame(rows, SCHEMA)
    model = fit_boosted_trees(train, s)
    again = fit_boosted_trees(train.repartition(5).orderBy(F.desc("_id")), s)
    assert all(np.array_equal(model.nodes[name], again.nodes[name]) for name in model.nodes)
    model.save(spark, f"{scratch}/trees")
    new = spark.createDataFrame(made_rows(200, seed=2), SCHEMA)
    scored = BoostedTrees.load(spark, f"{scratch}/trees").score(new, ["_id", "label"]).collect()
    assert np.mean([(r.label == 1) == (r.prediction == 1) for r in scored]) > 0.9
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in scored)
    assert [r.probability for r in model.score(new, ["_id"]).collect()] == [r.probability for r in scored]


def test_one_class_and_no_rows_give_one_probability(spark):
    same = [(f"r{i}", [float(i), math.nan], 1) for i in range(20)]
    new = spark.createDataFrame(same, SCHEMA)
    for train in (new, new.limit(0)):
        found = {r.probability for r in fit_boosted_trees(train, BoostingSettings(rounds=2)).score(new, ["_id"]).collect()}
        assert len(found) == 1


# --- ordered category codes -------------------------------------------------------------

def plain_codes(train, columns):
    seen, out = {}, {}
    for row in sorted(train, key=lambda r: (hashlib.md5(f"101:{r[0]}".encode()).hexdigest(), r[0])):
        for column, level in zip(columns, row[2:]):
            n, s = seen.get((column, level), (0, 0))
            out[row[0], column] = (s + 0.5) / (n + 1)
            seen[column, level] = n + 1, s + (row[1] == 1)
    return out, seen


def test_codes_use_earlier_records_only(spark):
    rng = np.random.default_rng(3)
    schema, columns = "_id string, label int, race string, unit string", ["race", "unit"]
    train = [(f"t{i}", int(rng.choice([0, 1, 2, -1])), str(rng.choice(["A", "a", "B "], p=[0.8, 0.1, 0.1])), None if i % 7 == 0 else f"u{i % 9}")
             for i in range(500)]
    train[5] = ("t5", None, "A", "once")
    frame = spark.createDataFrame(train, schema).repartition(4)
    expected, seen = plain_codes(train, columns)
    codes = ordered_codes(frame, columns, "_id", "label")
    assert codes.columns == ["_id", "column_name", "code"]
    assert {(r[0], r[1]): r[2] for r in codes.collect()} == expected

    new = spark.createDataFrame([("n1", 0, "A", None), ("n2", 0, "unseen", "once")], schema)
    found = {(r[0], r[1]): r[2] for r in codes_of_new(new, category_statistics(frame, columns, "label"), columns, "_id").collect()}
    known = {key: (s + 0.5) / (n + 1) for key, (n, s) in seen.items()}
    assert found == {("n1", "race"): known["race", "A"], ("n1", "unit"): known["unit", None],
                     ("n2", "race"): 0.5, ("n2", "unit"): known["unit", "once"]}
