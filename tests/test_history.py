"""Periods of current and home city against a day-by-day recomputation."""

import random

from geomarts.operators.history import FOREVER, periods_of


def on_day(rows, today, min_days):
    """Current and home city from the messages known on one day."""
    known = [(day, place, city) for place, (day, until, city) in enumerate(rows) if day <= today < until]
    if not known:
        return None
    active = {(city, day) for day, _, city in known}
    runs = []
    for city, day in active:
        first = day
        while (city, first - 1) in active:
            first -= 1
        runs.append((-day, first - day - 1, city))
    homes = sorted(r for r in runs if -r[1] >= min_days)
    return max(known)[2], homes[0][2] if homes else 0


def test_periods_equal_every_single_day():
    rnd = random.Random(4)
    for _ in range(400):
        rows = []
        for day in range(1, 25):
            for _ in range(rnd.choice([0, 1, 1, 2, 3])):
                rows.append((day, rnd.choice([FOREVER, FOREVER, min(25, day + rnd.randint(1, 9))]), rnd.randint(1, 3)))
        periods = periods_of(rows, min_days=3)
        for today in range(0, 28):
            assert [p[2:] for p in periods if p[0] <= today <= p[1]] == [s for s in [on_day(rows, today, 3)] if s], (rows, today)
        assert all(a[1] + 1 < b[0] or a[2:] != b[2:] for a, b in zip(periods, periods[1:]))
