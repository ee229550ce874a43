"""Deletion of people from a stored log: only their events leave, and a failed run loses nothing."""

import datetime as dt
import os
import shutil

import pytest

from geomarts.plans import erasure
from geomarts.plans.erasure import IN_TRANSIT, erase_people
from geomarts.sources.events import EVENTS_SCHEMA, PAYLOAD_SCHEMA, write_event_layer


def event(day, **fields):
    payload = tuple(fields.get(f.name) for f in PAYLOAD_SCHEMA.fields)
    return (payload, fields.get("kind", "message"), 1.5, None, day and dt.date(2022, 5, day))


# Made up for the test: users 7 and 8 ask to be deleted.
LOG = [
    event(1, message_from=1, message_to=2, tags=[]), event(1, message_from=1, message_to=2, tags=[]),
    event(2, message_from=7, message_to=2), event(2, message_from=2, message_to=7, tags=[None]), event(2, user=" +7 "), event(2, user="7.0"),
    event(3, message_from=8), event(3, reaction_from="007"),  # a day of theirs alone
    event(4, user="deleted", subscription_user="8"), event(4, user="70"), event(4, message_from=1, user="7"), event(4, user="99999999999999999999"),
    event(None, message_from=8), event(None, message_from=3),
]
KEPT = [LOG[0], LOG[1], event(2, message_from=2, tags=[None]), LOG[5], LOG[9], LOG[11], LOG[13]]


def files(path, hidden=False):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet") and (hidden or IN_TRANSIT not in d)}


def stored(spark, path):
    return sorted(map(repr, spark.read.schema(EVENTS_SCHEMA).parquet(path).collect()))


def test_only_asked_people_leave_and_other_days_stay_untouched(spark, scratch):
    write_event_layer(spark.createDataFrame(LOG, EVENTS_SCHEMA), scratch)
    before = files(scratch)
    people = spark.createDataFrame([(7,), (8,), (7,), (None,), (500,)], "user_id long")
    erase_people(spark, scratch, people)
    want = sorted(map(repr, spark.createDataFrame(KEPT, EVENTS_SCHEMA).collect()))
    after = files(scratch)
    assert stored(spark, scratch) == want
    assert {f for f in before if f in after} == {f for f in before if "date=2022-05-01" in f}
    assert sum(spark.read.parquet(f).count() for f in files(scratch, hidden=True)) == len(KEPT)  # no copies are left behind
    erase_people(spark, scratch, people)
    assert files(scratch) == after


def test_a_run_that_fails_while_days_are_replaced_can_be_repeated(spark, scratch, monkeypatch):
    log = f"{scratch}/log"
    write_event_layer(spark.createDataFrame(LOG, EVENTS_SCHEMA), log)
    people = spark.createDataFrame([(7,), (8,)], "user_id long")

    def lose_a_day(*_):
        shutil.move(f"{log}/date=2022-05-02", f"{scratch}/lost")
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr("geomarts.plans.erasure.write_event_layer", lose_a_day)
        try:
            erase_people(spark, log, people)
        except OSError:
            pass
    assert not os.path.exists(f"{log}/date=2022-05-02")
    erase_people(spark, log, people)
    assert stored(spark, log) == sorted(map(repr, spark.createDataFrame(KEPT, EVENTS_SCHEMA).collect()))


@pytest.mark.parametrize("most_sent", [0, 10])  # people are joined by shuffled rows, or sent to every task
def test_people_leave_whether_they_are_sent_to_the_tasks_or_not(spark, most_sent):
    event = "named_struct('message_id', id, 'message_from', IF(id % 3 = 0, NULL, id), 'message_to', id + 1, 'user', IF(id % 3 = 0, CAST(id AS STRING), NULL), 'reaction_from', CAST(NULL AS STRING), 'subscription_user', CAST(NULL AS STRING), 'datetime', CAST(NULL AS STRING))"
    log = spark.range(12).selectExpr(f"{event} AS event", "DATE'2022-05-01' AS date", "1.0D AS lat", "2.0D AS lon")
    people = spark.createDataFrame([(4,), (6,)], "user_id long")
    left = erasure.without_people(log, people, most_sent).select("event.message_id", "event.message_to").collect()
    assert sorted(map(tuple, left), key=lambda r: r[0]) == [(i, None if i + 1 in (4, 6) else i + 1) for i in range(12) if i not in (4, 6)]
