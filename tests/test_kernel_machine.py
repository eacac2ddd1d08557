"""The kernel machine against a plain solver of its dual, on rows made here."""

import tracemalloc

import numpy as np
import pandas as pd

from clinrisk.modeling import kernel_machine
from clinrisk.modeling.kernel_machine import KernelMachine, fit_kernel_machine


def plain_machine(x, t, g, cost=1.0):
    """Sequential minimal optimisation: move the pair that violates most."""
    k = np.exp(-g * ((x[:, None] - x) ** 2).sum(axis=2))
    a, slope = np.zeros(len(t)), -np.ones(len(t))
    while True:
        up, down = np.where(t > 0, a < cost, a > 0), np.where(t > 0, a > 0, a < cost)
        value = -t * slope
        i, j = np.argmax(np.where(up, value, -np.inf)), np.argmin(np.where(down, value, np.inf))
        if value[i] - value[j] < 1e-6:
            return lambda z: np.exp(-g * ((z[:, None] - x) ** 2).sum(axis=2)) @ (a * t) + (value[i] + value[j]) / 2
        step = (value[i] - value[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, cost - a[i] if t[i] > 0 else a[i], a[j] if t[j] > 0 else cost - a[j])
        a[i] += t[i] * step
        a[j] -= t[j] * step
        slope += t * step * (k[i] - k[j])


def test_machine_agrees_with_the_exact_one(spark, scratch, monkeypatch):
    rng = np.random.default_rng(4)
    x, new = rng.random((400, 5)), rng.random((300, 5))
    label = np.where(((x - 0.5) ** 2).sum(axis=1) + rng.normal(0, 0.05, 400) > 0.4, 1, rng.choice([0, 2, -1], 400))
    exact = plain_machine(x, np.where(label == 1, 1.0, -1.0), 1 / (5 * x.var()))
    train = spark.createDataFrame([(f"r{i}", v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x, label))], "_id string, features array<double>, label int").coalesce(1)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(new)], "_id int, features array<double>")
    for landmarks, apart in ((600, 0.3), (120, 0.5)):
        monkeypatch.setattr(kernel_machine, "LANDMARKS", landmarks)
        fit_kernel_machine(train).save(spark, f"{scratch}/m{landmarks}")
        got = KernelMachine.load(spark, f"{scratch}/m{landmarks}").score(queries, ["_id"]).orderBy("_id").toPandas()
        assert np.abs(got["decision"] - exact(new)).max() < apart
        assert np.mean((got["prediction"] == 1) == (exact(new) > 0)) > 0.95


def test_memory_does_not_grow_with_the_rows_of_a_batch():
    rng = np.random.default_rng(2)
    landmarks, to_space, x = rng.random((600, 20)), rng.random((600, 600)), rng.random((10_000, 20))
    frame = pd.DataFrame({"features": list(x), "y": np.arange(10_000.0)})
    kernel = np.exp(-0.5 * ((x[::97, None] - landmarks) ** 2).sum(axis=2))
    tracemalloc.start()
    got = [(part["y"].to_numpy(), np.array([v[0] for v in part["place"]])) for part in kernel_machine._placed(landmarks, to_space, 0.5)(iter([frame]))]
    decisions = kernel_machine._decisions(frame["features"], landmarks, to_space[:, 0], 0.5, 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    y, first = (np.concatenate(c) for c in zip(*got))
    assert (y == np.arange(10_000)).all() and np.allclose(first[::97], kernel @ to_space[:, 0])
    assert np.allclose(decisions, first + 1) and peak < 60e6  # all rows at once take some 200 MB
