"""Logistic regression by Newton's method, with one pass over the rows for each step.

A task adds up its share of the gradient and of the information matrix, a few dozen numbers whatever the
number of rows. The steps run on standardised factors, so that units don't matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 40
#: A fit has converged when no standardised coefficient moves further than this.
TOLERANCE = 1e-9
#: Factors whose correlation matrix has a smaller share in one direction depend on each other.
LEAST_SPREAD = 1e-11


@dataclass
class LogisticFit:
    """The number of rows; coefficients and standard errors by factor, None without a unique finite maximum."""

    n: int
    coefficients: dict[str, float] | None = None
    errors: dict[str, float] | None = None


def _step_sums(rows: DataFrame, outcome: str, factors: Sequence[str], center: np.ndarray, scale: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gradient and the information matrix at the coefficients `at`, intercept first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, information = np.zeros(len(at)), np.zeros((len(at), len(at)))
        for batch in batches:
            x = np.stack([np.ones(len(batch)), *[(batch[c].to_numpy() - m) / s for c, m, s in zip(factors, center, scale, strict=True)]], axis=1)
            p = 1 / (1 + np.exp(-np.clip(x @ at, -700, 700)))
            gradient += x.T @ (batch[outcome].to_numpy() - p)
            information += (x * (p * (1 - p))[:, None]).T @ x
        numbers = np.concatenate([gradient, information.ravel()])
        yield pa.record_batch({"i": pa.array(np.arange(len(numbers))), "x": pa.array(numbers)})

    sums = rows.select(outcome, *factors).mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").toArrow()["x"].to_numpy()
    return sums[: len(at)], sums[len(at) :].reshape(len(at), len(at))


def logistic_regression(rows: DataFrame, outcome: str, factors: Sequence[str]) -> LogisticFit:
    """The unpenalised maximum-likelihood fit of a 0/1 ``outcome`` on ``factors`` and an intercept.

    ``rows`` has no missing values and is read once a step, so pass a stored table. There is no unique finite maximum if
    a factor is constant or follows from others, or if some combination of factors separates the outcomes.
    """
    names = list(factors)
    stats = rows.agg(F.count("*"), *[f(c) for c in names for f in (F.avg, F.stddev_pop)]).first()
    fit = LogisticFit(stats[0])
    if not fit.n or any(not s for s in stats[2::2]):
        return fit
    center, scale = np.array(stats[1::2], float), np.array(stats[2::2], float)
    at = np.zeros(len(names) + 1)
    for step in range(MOST_STEPS):
        gradient, information = _step_sums(rows, outcome, names, center, scale, at)
        spread = np.linalg.eigvalsh(information)
        # The first matrix is that of the factors alone; later ones also flatten as separated outcomes get certain.
        if not np.isfinite(spread).all() or spread[0] <= LEAST_SPREAD * (spread[-1] if step == 0 else fit.n / 4):
            return fit
        move = np.linalg.solve(information, gradient)
        at = at + np.clip(move, -5, 5)
        if np.abs(move).max() < TOLERANCE:
            errors = np.sqrt(np.diag(np.linalg.inv(information)))
            fit.coefficients = dict(zip(names, (at[1:] / scale).tolist(), strict=True))
            fit.errors = dict(zip(names, (errors[1:] / scale).tolist(), strict=True))
            return fit
    return fit
