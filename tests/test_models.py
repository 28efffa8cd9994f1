"""Model properties: exact logistic optimum, save/load, staged margins, planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from propensia.plans import modeling


@pytest.fixture(scope="module")
def planted(spark):
    """Rows with a planted linear signal, a constant and a duplicated column."""
    rng = np.random.default_rng(7)
    n = 3000
    x = rng.normal(size=(n, 3))
    logit = -2.0 + 1.5 * x[:, 0] - 1.0 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), 1.0, float(x[i, 0])) for i in range(n)]
    return spark.createDataFrame(rows, "account_id bigint, has_done_upselling int, a double, b double, c double, k double, a2 double")


FEATURES = ["a", "b", "c", "k", "a2"]


def newton_reference(pdf, features, c=1.0):
    x = pdf[features].to_numpy(float)
    y = pdf["has_done_upselling"].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = np.hstack([(x - mu) / sd, np.ones((len(y), 1))])
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        g = z.T @ (w * (p - y))
        g[:-1] += beta[:-1] / c
        h = (z * (w * p * (1 - p))[:, None]).T @ z
        h[np.arange(len(beta) - 1), np.arange(len(beta) - 1)] += 1 / c
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_rows_of_a_split_are_joined_once(spark, monkeypatch):
    log = spark.createDataFrame([(1, "train"), (2, "test"), (3, "train"), (3, "test"), (4, "train")], "account_id long, split string")
    monkeypatch.setattr(modeling, "model_rows", lambda *_: spark.range(6).withColumnRenamed("id", "account_id"))
    monkeypatch.setattr(modeling.tables, "score_log", lambda *_: log)
    rows = modeling.split_rows(spark, "made-up-input", "train")
    assert sorted(r.account_id for r in rows.collect()) == [1, 4]
    assert "Join" not in rows._jdf.queryExecution().toString()
    assert modeling.split_rows(spark, "made-up-input", "train") is rows
