"""Logistic regression for every penalty and fold at once, in a few passes over the rows.

All models are fitted side by side by Newton steps.  One pass sums the loss,
gradient and curvature of every model; the step of each model, with its
elastic-net penalty, is then a problem in a handful of numbers.  The minimum
is the one that ``operators.logistic.fit_logistic`` finds, for which every
model needs passes of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A model is done when a step promises to lower its loss by less than this.
TOLERANCE = 1e-10
MAX_STEPS = 100


@dataclass
class Fit:
    intercept: float
    coefficients: np.ndarray


@dataclass
class _State:
    """One model on its way down, in standardized features; the intercept comes first."""

    l1: float
    l2: float
    at: np.ndarray
    next: np.ndarray
    loss: float = np.inf
    promised: float = 0.0
    done: bool = False

    def penalized(self, loss: float, at: np.ndarray) -> float:
        return loss + self.l1 * np.abs(at[1:]).sum() + self.l2 / 2 * (at[1:] ** 2).sum()

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take in the sums at ``next`` and choose where to look after it."""
        found = self.penalized(loss, self.next)
        if found > self.loss + 1e-4 * self.promised + 1e-14:
            # too far: half the step, which promises half as much
            self.promised /= 2
            self.next = (self.at + self.next) / 2
            self.done = -self.promised < TOLERANCE
            return
        self.at, self.loss = self.next, found
        self.next = newton_point(self.at, gradient, curvature, self.l1, self.l2)
        change = self.next - self.at
        self.promised = float(gradient @ change) + self.penalized(0.0, self.next) - self.penalized(0.0, self.at)
        self.done = -self.promised < TOLERANCE


def newton_point(at: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimum of the loss's quadratic model around ``at`` plus the penalty, one coordinate at a time."""
    point, slope = at.copy(), gradient.copy()
    for _ in range(10_000):
        largest = 0.0
        for j in range(len(at)):
            bend = curvature[j, j]
            if bend <= 0:
                continue
            pull = bend * point[j] - slope[j]
            new = pull / bend if j == 0 else np.sign(pull) * max(abs(pull) - l1, 0.0) / (bend + l2)
            move = new - point[j]
            if move:
                point[j] = new
                slope += curvature[:, j] * move
                largest = max(largest, abs(move))
        if largest < 1e-12:
            break
    return point


def fit_penalties(
    rows: DataFrame, fold: str, label: str, features: list[str], penalties: list[tuple[float, float]]
) -> dict[tuple[float, float, int], Fit]:
    """A model for each (regularization, elastic-net mix) and value of ``fold``, fitted on the rows of all other folds.

    ``label`` is 0 or 1, and the features hold neither NULL nor NaN.  As in
    MLlib, the penalty weighs standardized coefficients and spares the
    intercept, a constant feature gets 0, and labels all alike give an
    infinite intercept.  Folds that hold every row have no model, and rows
    without a fold are left out.
    """
    rows = rows.where(F.col(fold).isNotNull())
    values = [F.col(f).cast("double") for f in features]
    data = rows.select(F.col(fold).cast("int"), F.col(label).cast("double"), *values)
    centre = [F.avg(v).alias(f"m{i}") for i, v in enumerate(values)]
    spread = [F.var_pop(v).alias(f"v{i}") for i, v in enumerate(values)]
    parts = rows.groupBy(F.col(fold).alias("fold")).agg(F.count("*").alias("n"), F.sum(label).alias("positive"), *centre, *spread).collect()
    fits, states, scales = {}, {}, {}
    for held in sorted(p.fold for p in parts):
        own = [p for p in parts if p.fold != held]
        if not own:
            continue
        n, positive = sum(p.n for p in own), sum(p.positive for p in own)
        share = np.array([p.n / n for p in own])[:, None]
        means = np.array([[p[f"m{i}"] for i in range(len(features))] for p in own])
        mean = (share * means).sum(axis=0)
        variance = (share * (np.array([[p[f"v{i}"] for i in range(len(features))] for p in own]) + (means - mean) ** 2)).sum(axis=0)
        deviation = np.sqrt(variance * n / max(n - 1, 1))
        scales[held] = (n, mean, np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 1e-12 * np.abs(mean)))
        for reg, mix in penalties:
            if positive in (0, n):
                fits[reg, mix, held] = Fit(np.inf if positive else -np.inf, np.zeros(len(features)))
                continue
            start = np.zeros(len(features) + 1)
            start[0] = np.log(positive / (n - positive))
            states[reg, mix, held] = _State(reg * mix, reg * (1 - mix), start, start)
    for _ in range(MAX_STEPS):
        active = [key for key, state in states.items() if not state.done]
        if not active:
            break
        sums = _sums(data, [(key[2], *scales[key[2]][1:], states[key].next) for key in active])
        for key, (loss, gradient, curvature) in zip(active, sums, strict=True):
            n = scales[key[2]][0]
            states[key].advance(loss / n, gradient / n, curvature / n)
    for key, state in states.items():
        _, mean, scale = scales[key[2]]
        coefficients = state.at[1:] * scale
        fits[key] = Fit(float(state.at[0] - coefficients @ mean), coefficients)
    return fits


def _sums(data: DataFrame, models: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Loss, gradient and curvature of each model (held-out fold, feature means and scales, weights), from one pass."""
    width = len(models[0][3])
    terms = 1 + width + width * width

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), terms))
        for batch in batches:
            folds, labels, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            raw = np.column_stack(columns)
            for held in {m[0] for m in models}:
                own = [i for i, m in enumerate(models) if m[0] == held]
                _, mean, scale, _ = models[own[0]]
                inside = folds != held
                x = np.column_stack([np.ones(inside.sum()), (raw[inside] - mean) * scale])
                y = labels[inside]
                for i in own:
                    z = x @ models[i][3]
                    tail = np.exp(-np.abs(z))
                    p = np.where(z >= 0, 1.0, tail) / (1 + tail)
                    total[i, 0] += (np.maximum(z, 0) + np.log1p(tail) - y * z).sum()
                    total[i, 1 : 1 + width] += (p - y) @ x
                    total[i, 1 + width :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["term", "value"])

    summed = data.mapInArrow(part, "term int, value double").groupBy("term").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(len(models) * terms)
    for r in summed:
        total[r.term] = r.value
    return [(t[0], t[1 : 1 + width], t[1 + width :].reshape(width, width)) for t in total.reshape(len(models), terms)]
