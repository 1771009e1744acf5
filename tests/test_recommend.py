"""Recommendation jobs against brute-force NumPy/pandas versions over the same ratings."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from tablekit.operators import linalg


def _clean_pd(root):
    r = pd.read_parquet(f"{root}/ratings.parquet")
    r = r[r.rating.notna()].sort_values(["user_id", "item_id", "rated_at", "rating"])
    return r.groupby(["user_id", "item_id"], as_index=False).last()


def _dense(clean):
    users = sorted(clean.user_id.unique())
    items = sorted(clean.item_id.unique())
    m = np.zeros((len(users), len(items)))
    ui = {u: i for i, u in enumerate(users)}
    ii = {t: i for i, t in enumerate(items)}
    for u, t, r in zip(clean.user_id, clean.item_id, clean.rating):
        m[ui[u], ii[t]] = r
    return m, ui, ii


@pytest.fixture(scope="module")
def clean(sf001):
    return _clean_pd(sf001)


def test_small_matrix_rank2_rebuild(spark):
    # A 6 x 4 matrix with zeros left out, as users x items.
    rows = [[5, 5, 0, 5], [5, 0, 3, 4], [3, 4, 0, 3], [0, 0, 5, 3], [5, 4, 4, 5], [5, 4, 5, 5]]
    cells = [(str(i), str(j), float(v)) for i, r in enumerate(rows) for j, v in enumerate(r) if v]
    df = spark.createDataFrame(cells, "user_id string, item_id string, rating double")
    sv = [r.singular_value for r in linalg.singular_values(df, 4).orderBy("component").collect()]
    np.testing.assert_allclose(sv, [17.7139, 6.3917, 3.0980, 1.3290], atol=1e-4)
    got = {(r.user_id, r.item_id): r.approx for r in linalg.low_rank_cells(df, 2).collect()}
    assert got[("0", "0")] == pytest.approx(5.2885, abs=1e-4)
    assert got[("3", "3")] == pytest.approx(2.3846, abs=1e-4)


@pytest.fixture
def crowd(spark):
    # Made up for the test: everybody rated one item, some users always give 3.7.
    draw = random.Random(3)
    rows = [(f"{u}", f"{i}", 3.7 if u % 9 == 0 else draw.choice([0.0, 1.0, 2.5, 4.1])) for u in range(80)
            for i in ["popular", *draw.sample(range(15), 4)]]
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
