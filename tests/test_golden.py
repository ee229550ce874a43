"""A small hand-checked log: eighteen events, two cities, the three marts."""

import datetime as dt

import pytest
from pyspark.sql import Row

from geomarts.plans import marts
from geomarts.sources.events import EVENTS_SCHEMA

SYDNEY = (-33.865, 151.209)
MELBOURNE = (-37.814, 144.963)

# (id, kind, "MM-DD HH:MM" in 2022 UTC, actor, recipient, channel, lat, lon); made up for the test.
EVENTS = [
    (1, "message", "05-29 10:00", 9, None, None, *SYDNEY),
    (2, "message", "05-30 10:00", 9, None, None, *SYDNEY),
    (3, "message", "05-31 08:00", 9, None, None, *MELBOURNE),
    (4, "message", "05-31 20:00", 9, None, None, *SYDNEY),
    (5, "message", "06-01 10:00", 10, None, None, -33.870, 151.209),
    (6, "message", "06-01 11:00", 11, 9, None, -33.866, 151.209),
    (7, "message", "06-01 12:00", 12, None, None, -33.880, 151.209),
    (8, "message", "06-01 13:00", 13, None, None, -33.867, 151.209),
    (9, "message", "06-02 09:00", 14, None, None, None, None),
    (10, "subscription", "06-02 10:00", 9, None, 100, None, None),
    (11, "subscription", "06-02 10:00", 9, None, 200, None, None),
    (12, "subscription", "06-02 10:00", 10, None, 100, None, None),
    (13, "subscription", "06-02 10:00", 10, None, 200, None, None),
    (14, "subscription", "06-02 10:00", 11, None, 100, None, None),
    (15, "subscription", "06-02 10:00", 12, None, 100, None, None),
    (16, "subscription", "06-02 10:00", 13, None, 300, None, None),
    (17, "reaction", "05-31 09:00", 10, None, None, *MELBOURNE),
    (18, "reaction", "06-02 11:00", None, None, None, None, None),
]


def _row(i, kind, when, actor, to, channel, lat, lon):
    t = dt.datetime.strptime("2022-" + when, "%Y-%m-%d %H:%M")
    msg = kind == "message"
    payload = Row(
        message_id=i if msg else None,
        message_from=actor if msg else None,
        message_to=to,
        message_channel_to=None,
        message_ts=t if msg else None,
        message=None,
        tags=None,
        reaction_from=str(actor) if kind == "reaction" and actor is not None else None,
        reaction_type="like" if kind == "reaction" else None,
        user=str(actor) if kind == "subscription" else None,
        subscription_channel=channel,
        subscription_user=None,
        datetime=None if msg else t.strftime("%Y-%m-%d %H:%M:%S.000"),
    )
    return (payload, kind, lat, lon, t.date())


@pytest.fixture(scope="module")
def golden(spark):
    events = spark.createDataFrame([_row(*e) for e in EVENTS], EVENTS_SCHEMA)
    cities = spark.createDataFrame(
        [(1, "Sydney", *SYDNEY, "Australia/Sydney"), (2, "Melbourne", *MELBOURNE, "Australia/Melbourne")],
        "id bigint, city string, city_lat double, city_lon double, timezone string",
    )
    located = marts.sender_messages(events, cities)
    return events, located, marts.user_last_city(located)


def d(s):
    return dt.date.fromisoformat("2022-" + s)


def test_user_activity(golden):
    _, located, latest = golden
    got = {r["user_id"]: r for r in marts.user_activity(located, latest, min_days=3).collect()}
    assert sorted(got) == [9, 10, 11, 12, 13]
    u9 = got[9]
    assert (u9.act_city, u9.home_city, u9.home_last_day) == ("Sydney", "Sydney", d("05-31"))
    assert u9.travel_array == ["Sydney", "Melbourne", "Sydney"] and u9.travel_count == 3
    assert u9.local_time == dt.datetime(2022, 6, 1, 6, 0)
    for user, hour in [(10, 20), (11, 21), (12, 22), (13, 23)]:
        r = got[user]
        assert (r.act_city, r.home_city, r.travel_array, r.travel_count) == ("Sydney", None, ["Sydney"], 1)
        assert r.local_time == dt.datetime(2022, 6, 1, hour, 0)


def test_geo_zones(golden):
    events, _, latest = golden
    rows = {
        (r.city, r.month, r.week): (
            (r.week_message, r.week_reaction, r.week_subscription, r.week_user),
            (r.month_message, r.month_reaction, r.month_subscription, r.month_user),
        )
        for r in marts.geo_zones(events, latest).collect()
    }
    assert rows == {
        ("Sydney", 5, 21): ((1, 0, 0, 1), (4, 1, 0, 2)),
        ("Sydney", 5, 22): ((3, 1, 0, 1), (4, 1, 0, 2)),
        ("Sydney", 6, 22): ((4, 0, 7, 3), (4, 0, 7, 3)),
        (None, 6, 22): ((1, 1, 0, 1), (1, 1, 0, 1)),
    }


def test_friend_recommend(golden):
    events, _, latest = golden
    as_of = dt.datetime(2022, 6, 3, 0, 0)
    got = marts.friend_recommend(events, latest, 1.0, as_of).collect()
    assert sorted((r.user_left, r.user_right, r.zone_id, r.shared_channels) for r in got) == [
        (9, 10, "Sydney", 2),
        (10, 11, "Sydney", 1),
    ]
    assert all(r.processed_dttm == as_of and r.local_time == dt.datetime(2022, 6, 3, 10, 0) for r in got)


def test_member_cap_keeps_first_memberships(golden):
    events, _, latest = golden
    # The first three memberships in (channel, user) order are (100, 9), (100, 10), (100, 11).
    got = marts.friend_recommend(events, latest, 1.0, dt.datetime(2022, 6, 3), member_cap=3).collect()
    assert sorted((r.user_left, r.user_right, r.shared_channels) for r in got) == [(9, 10, 1), (10, 11, 1)]
