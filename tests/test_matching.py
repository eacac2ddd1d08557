"""Matched controls and the power transform against plain versions, on rows made here."""

import math

import numpy as np
import pytest

from clinrisk.modeling.propensity import propensity_scores
from clinrisk.operators.matching import nearest_matches
from clinrisk.operators.power_transform import POWERS, fit_powers, power_expr


def plain_matches(rows, limit):
    """Take pairs by distance, then by the ids; skip used subjects."""
    cases, controls = ([r for r in rows if r[1] == side] for side in (1, 0))
    pairs = sorted((round(abs(a[2] - b[2]), 9), a[0], b[0]) for a in cases for b in controls)
    used = {}
    for distance, a, b in pairs:
        if distance <= limit and a not in used and b not in used:
            used[a], used[b] = b, a
    return used


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_matches_equal_the_plain_order_of_pairs(spark, share):
    rng = np.random.default_rng(int(share * 10))
    scores = rng.random(60)
    rows = [(i, int(rng.random() < share), float(rng.choice(scores))) for i in range(400)]
    frame = spark.createDataFrame(rows, "subject_id long, heart_flag int, score double").repartition(3)
    assert dict(nearest_matches(frame, 0.03, "subject_id", "heart_flag").collect()) == plain_matches(rows, 0.03)
    assert nearest_matches(frame.where("heart_flag = 1"), 0.03, "subject_id", "heart_flag").count() == 0
    assert nearest_matches(frame.limit(0), 0.03, "subject_id", "heart_flag").count() == 0


def test_propensity_of_one_trait_is_the_share_of_cases(spark):
    rows = [(i, 50 if i % 4 else None, [" a", "A", "b ", None][i % 4], int(i % 8 < 3)) for i in range(80)]
    scored = propensity_scores(spark.createDataFrame(rows, "id int, age int, unit string, case int"), "age", ["unit"], "case").collect()
    assert np.mean([r.score for r in scored]) == pytest.approx(np.mean([r.case for r in scored]), abs=1e-4)
    for unit in ({" a", "A"}, {"b "}):
        own = [r for r in scored if r.unit in unit]
        assert own[0].score == pytest.approx(np.mean([r.case for r in own]), abs=1e-3)


def plain_power(x, p):
    if x < 0:
        return -plain_power(-x, 2 - p)
    return math.log1p(x) if p == 0 else ((x + 1) ** p - 1) / p


def test_power_is_the_most_likely_one(spark):
    rng = np.random.default_rng(8)
    data = {"long_tail": np.exp(rng.normal(3, 1, 300)), "signed": rng.normal(0, 2, 300) ** 3, "low": -np.exp(rng.normal(size=300))}
    rows = [(*map(float, values), 7.0, None) for values in zip(*data.values())] + [(None, math.nan, None, 7.0, None)]
    names = [*data, "same", "empty"]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(3)
    expected = {"same": 1.0, "empty": 1.0}
    for name, values in data.items():
        def likelihood(p, values=values):
            return (-len(values) / 2 * math.log(np.var([plain_power(x, p) for x in values]))
                    + (p - 1) * sum(math.copysign(math.log1p(abs(x)), x) for x in values))
        expected[name] = max(POWERS, key=likelihood)
    assert fit_powers(frame, names) == expected
    for p in (-2.0, 0.0, 0.35, 1.0, 2.0):
        got = [r[0] for r in frame.select(power_expr("signed", p)).collect()]
        want = [None if math.isnan(r.signed) else plain_power(r.signed, p) for r in frame.select("signed").collect()]
        assert got == [None if w is None else pytest.approx(w) for w in want]
