"""Power transform: the exponent that makes a skewed column most nearly normal.

The exponents between -2 and 2 in steps of a hundredth are tried at once: one pass
over the rows adds up, per column and exponent, what the likelihood needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.functions import nan_to_null

POWERS = tuple(k / 100 for k in range(-200, 201))


def power_expr(c: str, power: float) -> Column:
    """The column raised: ``((x + 1)^p - 1) / p`` for x from 0 on, and the mirror image
    with the exponent ``2 - p`` below; logarithms where the exponent is 0."""
    x = nan_to_null(F.col(c).cast("double"))
    if power == 1:
        return x

    def raised(size: Column, p: float) -> Column:
        return F.log1p(size) if p == 0 else (F.pow(size + 1, F.lit(p)) - 1) / p
    return F.when(x >= 0, raised(x, power)).otherwise(-raised(-x, 2 - power))


def _raised(x: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Each value (rows) under each exponent (columns)."""
    logs, exponents = np.log1p(np.abs(x))[:, None], np.where(x[:, None] >= 0, powers, 2 - powers)
    safe = np.where(exponents == 0, 1.0, exponents)
    return np.where(x[:, None] >= 0, 1, -1) * np.where(exponents == 0, logs, np.expm1(safe * logs) / safe)


def _sums(centres: list[float]):
    """(column, power, n, total, squares, jacobian) of a task's rows.  Values are taken
    less that of the column's centre, which keeps small variances exact."""
    powers = np.array(POWERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, jacobian = np.zeros((2, len(centres), 1))
        total, squares = np.zeros((2, len(centres), len(powers)))
        for batch in batches:
            for j, centre in enumerate(centres):
                held = batch.column(j).drop_null().to_numpy()
                base = _raised(np.array([centre]), powers)
                for low in range(0, len(held), 2000):
                    x = held[low : low + 2000]
                    moved = _raised(x, powers) - base
                    n[j] += len(x)
                    jacobian[j] += (np.sign(x) * np.log1p(np.abs(x))).sum()
                    total[j] += moved.sum(axis=0)
                    squares[j] += (moved**2).sum(axis=0)
        column, power = np.indices(total.shape)
        wide = [np.broadcast_to(a, total.shape).ravel() for a in (column, power, n, total, squares, jacobian)]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in wide], ["column", "power", "n", "total", "squares", "jacobian"])
    return run


def fit_powers(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """The most likely exponent of each column over its values, ties to the smaller.
    A constant or empty column gets 1, which leaves it unchanged."""
    values = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    known = train.agg(*(f(x).alias(f"{c} {name}") for c, x in values.items() for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max)))).first()
    powers = {c: 1.0 for c in columns}
    varied = [c for c in columns if known[f"{c} low"] != known[f"{c} high"]]
    if not varied:
        return powers
    sums = train.select(*(values[c].alias(c) for c in varied)).mapInArrow(
        _sums([known[f"{c} mean"] for c in varied]), "column long, power long, n double, total double, squares double, jacobian double")
    found = sums.groupBy("column", "power").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares", "jacobian"))).orderBy("column", "power").toPandas()
    variance = np.maximum(found["squares"] / found["n"] - (found["total"] / found["n"]) ** 2, np.finfo(float).tiny)
    likelihood = -found["n"] / 2 * np.log(variance) + (np.array(POWERS)[found["power"]] - 1) * found["jacobian"]
    best = likelihood.to_numpy().reshape(len(varied), -1).argmax(axis=1)
    return powers | {c: POWERS[k] for c, k in zip(varied, best)}
