"""Groups of near points, checked against means and distances computed afresh."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import duck

from climaframe import schema as S
from climaframe.operators.clustering import group_by_nearness
from climaframe.plans import profiles as P
from climaframe.plans import tables as TB


def assert_settled(points: np.ndarray, groups: np.ndarray, distances: np.ndarray, k: int) -> None:
    assert set(groups) == set(range(k))
    means = np.array([points[groups == g].mean(axis=0) for g in range(k)])
    to_all = np.linalg.norm(points[:, None] - means[None], axis=2)
    own = to_all[np.arange(len(points)), groups]
    assert np.allclose(own, distances, atol=1e-9)
    assert (own <= to_all.min(axis=1) + 1e-6).all()


def grouped(spark, points, k):
    table = spark.createDataFrame([(n, [float(v) for v in p]) for n, p in enumerate(points)], "id int, features array<double>")
    rows = sorted(group_by_nearness(table, k).collect())
    return np.array([r["group"] for r in rows]), np.array([r["distance"] for r in rows])


@pytest.mark.parametrize("seed,k", [(0, 2), (1, 5)])
def test_no_point_is_nearer_to_another_mean(spark, seed, k):
    points = np.random.default_rng(seed).random((60, 3)).round(1)
    assert_settled(points, *grouped(spark, points, k), k)


def test_fewer_different_points_than_groups(spark):
    groups, distances = grouped(spark, [(0, 1), (0, 1), (1, 0), (0, 1)], 5)
    assert sorted(set(groups)) == [0, 1] and groups[0] == groups[1] == groups[3] != groups[2]
    assert not distances.any()


def test_no_points(spark):
    assert group_by_nearness(spark.createDataFrame([], "id int, features array<double>"), 5).count() == 0


def test_countries_by_energy_mix(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["iso_code"]: r for r in P.energy_profile_groups_job(spark, data_dir).collect()}
    facts = duck(data_dir).execute(f"""WITH {TB.WAREHOUSE_CTES}
        SELECT c.iso_code, c.nome, a.fonte_energia_id AS source, sum(a.consumo) AS used
        FROM activity a JOIN countries c ON a.iso_code = c.iso_code WHERE a.ano = 2020 GROUP BY ALL""").df()
    sums = (facts.pivot(index=["iso_code", "nome"], columns="source", values="used")
            .reindex(columns=[i for i, *_ in S.ENERGY_SOURCES]).fillna(0.0))
    sums = sums[sums.sum(axis=1) > 0]
    assert {(r["iso_code"], r["pais"]) for r in got.values()} == set(sums.index)
    mixes = sums.div(sums.sum(axis=1), axis=0).to_numpy()
    rows = [got[code] for code, _ in sums.index]
    assert_settled(mixes, np.array([r["grupo"] for r in rows]), np.array([r["distancia"] for r in rows]),
                   min(5, len(np.unique(mixes, axis=0))))
