"""Pairs of users who share channels, and who may come to know each other."""

from collections import Counter
from itertools import combinations

import pytest

from geomarts.operators import social


@pytest.mark.parametrize("pairs_per_task", [10, 10**6])  # many blocks of users, or one
def test_co_member_pairs_equal_all_pairs_of_each_channel_without_shuffling_them(spark, pairs_per_task):
    channels = {c: [u * (-1) ** u for u in range(c, 60, c)] for c in range(1, 8)} | {-9: [2**60, 5], 99: [1000]}
    members = spark.createDataFrame([(c, u) for c, users in channels.items() for u in users], "channel_id long, user_id long")
    found = social.co_member_pairs(members, pairs_per_task)
    expected = Counter(pair for users in channels.values() for pair in combinations(sorted(users), 2))
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.user_left, r.user_right): r.shared_channels for r in rows} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "user_left" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
