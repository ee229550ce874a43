"""Influence against an exact solution, and cells that hold enough people."""

import numpy as np
import pytest

from geomarts.operators.influence import influence
from geomarts.operators.privacy import crowd_cells


def exact(links, follow=0.85):
    users = sorted({u for link in links for u in link})
    at = {u: i for i, u in enumerate(users)}
    step = np.zeros((len(users), len(users)))
    for a, b in links:
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(users))
    return dict(zip(users, np.linalg.solve(np.eye(len(users)) - follow * step, np.full(len(users), (1 - follow) / len(users)))))


@pytest.mark.parametrize("parts_of", [7, 500_000])  # the busy account is dealt to several tasks, or not
def test_influence_equals_the_exact_solution(spark, parts_of):
    rnd = np.random.default_rng(2)
    links = {(0, i) for i in range(1, 60)} | {(int(a), int(b)) for a, b in rnd.integers(20, 80, (150, 2)) if a != b} | {(90, 91), (91, 90), (92, 0)}
    found = influence(spark.createDataFrame(sorted(links), "src long, dst long"), parts_of=parts_of).collect()
    true = exact(links)
    assert {r.user_id for r in found} == set(true) and abs(sum(r.score for r in found) - 1) < 1e-3
    for r in found:
        assert abs(r.score - true[r.user_id]) <= 0.001 * true[r.user_id]
        assert (r.writers, r.recipients) == (sum(b == r.user_id for _, b in links), sum(a == r.user_id for a, _ in links))


def test_influence_broadcasts_nothing(spark):
    links = spark.createDataFrame([(i, (i * 7 + k) % 50) for i in range(50) for k in (1, 2) if (i * 7 + k) % 50 != i], "src long, dst long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert influence(links).count() == 50
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_cells_widen_until_they_hold_enough_people(spark):
    near = [(u, -0.005, 0.005) for u in (1, 2, 3, 3)]  # three people in one cell south of the equator
    apart = [(4, 10.001, 5.001), (5, 10.011, 5.001), (6, 10.021, 5.001), (7, -60.0, -170.0)]
    found = crowd_cells(spark.createDataFrame(near + apart, "user_id long, lat double, lon double"), min_people=3)
    assert sorted(map(tuple, found.collect())) == [(0, -1, 0, 3, 4), (2, 250, 125, 3, 3)]
