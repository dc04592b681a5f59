"""The calendar against Python's own date arithmetic, day by day."""

from __future__ import annotations

import datetime as dt

from martlet.plans.calendar import build_calendar


def _suffix(day: int) -> str:
    if 10 <= day <= 19:
        return "th"
    return {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _plain_week(d: dt.date) -> int:
    jan1 = d.replace(month=1, day=1)
    jan1_dow = (jan1.isoweekday() % 7) + 1  # Sunday = 1
    return (d.timetuple().tm_yday + jan1_dow - 2) // 7 + 1


def test_every_day_matches_python(spark):
    rows = build_calendar(spark).collect()
    assert len(rows) == 7305
    day = dt.date(2005, 1, 1)
    for r in rows:
        assert r.date == day
        assert r.day == day.day
        assert r.day_suffix == _suffix(day.day)
        assert r.day_name == day.strftime("%A")
        assert r.month_name == day.strftime("%B")
        assert r.day_of_week == (day.isoweekday() % 7) + 1
        assert r.week == _plain_week(day)
        assert r.iso_week == day.isocalendar()[1]
        q = (day.month - 1) // 3 + 1
        assert r.quarter == q and r.month == day.month and r.year == day.year
        q_start = dt.date(day.year, 3 * q - 2, 1)
        q_end = (dt.date(day.year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1))
        assert r.quarter_start == q_start and r.quarter_end == q_end
        assert r.date_text == day.isoformat()
        day += dt.timedelta(days=1)


def test_documented_cases(spark):
    cal = {r.date: r for r in build_calendar(spark).collect()}
    cases = [
        ("2005-01-01", "Saturday", 7, 1, 53, "st"),
        ("2005-01-02", "Sunday", 1, 2, 53, "nd"),
        ("2008-02-29", "Friday", 6, 9, 9, "th"),
        ("2008-12-29", "Monday", 2, 53, 1, "th"),
        ("2011-05-11", "Wednesday", 4, 20, 19, "th"),
        ("2013-07-23", "Tuesday", 3, 30, 30, "rd"),
        ("2024-12-31", "Tuesday", 3, 53, 1, "st"),
    ]
    for text, name, dow, week, iso, suffix in cases:
        r = cal[dt.date.fromisoformat(text)]
        assert (r.day_name, r.day_of_week, r.week, r.iso_week, r.day_suffix) == \
            (name, dow, week, iso, suffix)
    assert sum(1 for r in cal.values() if r.week != r.iso_week) == 2938
