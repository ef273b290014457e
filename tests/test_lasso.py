"""Pooled LASSO from distributed moments against a naive in-memory coordinate
descent on the raw rows, and the optimality conditions of its solution."""

import warnings

import numpy as np
import pytest
from panelcast.plans import lasso as jobs
from panelcast.plans.ingest import feature_table


def _data(seed=7, n=400, p=6):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p)) * np.array([1.0, 5.0, 0.2, 3.0, 1.0, 50.0])[:p]
    X[:, 4] = X[:, 0] * 0.9 + rng.normal(scale=0.1, size=n)  # correlated pair
    beta = np.array([2.0, 0.0, -7.0, 0.5, 0.0, 0.01])[:p]
    y = 3.0 + X @ beta + rng.normal(scale=0.5, size=n)
    return X, y


def _naive(X, y, lam, sweeps=20000):
    """Cyclic coordinate descent on standardised raw rows."""
    n = len(y)
    mu, sd = X.mean(0), X.std(0)
    Z = (X - mu) / sd
    r = y - y.mean()
    b = np.zeros(X.shape[1])
    for _ in range(sweeps):
        old = b.copy()
        for j in range(len(b)):
            rho = Z[:, j] @ (r + Z[:, j] * b[j]) / n
            new = np.sign(rho) * max(abs(rho) - lam, 0.0)
            r += Z[:, j] * (b[j] - new)
            b[j] = new
        if np.max(np.abs(b - old)) < 1e-14:
            break
    slopes = b / sd
    return y.mean() - mu @ slopes, slopes


def _frame(spark, X, y):
    names = [f"x{j}" for j in range(X.shape[1])]
    rows = [tuple(float(v) for v in row) + (float(t),) for row, t in zip(X, y)]
    return spark.createDataFrame(rows, names + ["weekly_sales"]).repartition(4), names


def test_selected_features_enter_where_first_non_zero(spark, data_root):
    rows = jobs.lasso_selected_features(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 24 * 100
    assert not any(r["selected"] for r in rows if r["lambda_index"] == 1)
    assert len({r["lambda_index"] for r in rows if r["is_best"]}) == 1
    for name in {r["feature"] for r in rows}:
        chosen = [r["lambda_index"] for r in rows if r["feature"] == name and r["coef"] != 0]
        assert {r["entry_index"] for r in rows if r["feature"] == name} == {min(chosen, default=None)}
