"""Suggested activity names and unusual load days, against plain Python over the same rows."""

import datetime as dt
import random
from collections import Counter
from statistics import median

from cohortlens import jobs
from cohortlens.functions.dates import parse_free_date
from cohortlens.operators.edits import close_texts
from cohortlens.plans.quality import load_anomalies
from cohortlens.sources.tables import Inputs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def plain(text):
    return text.strip().lower()


def test_close_texts_are_all_found(spark):
    rng = random.Random(3)
    texts = ["", "a", "é", "ab", "\tAb \n", "😀b", *("".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(120))]
    left, right = sorted(set(texts[::2])), sorted(set(texts[1::2]))
    a, b = (spark.createDataFrame([(t,) for t in [*side, None]], f"{name} string") for side, name in ((left, "a"), (right, "b")))
    for most in (0, 1, 2, 3):
        want = {(x, y, d) for x in left for y in right if (d := distance(plain(x), plain(y))) <= most}
        assert {tuple(r) for r in close_texts(a, b, "a", "b", most).collect()} == want


def test_suggestions_equal_comparing_all_names(spark, sf001):
    known = {r.assignment_name for r in Inputs(spark, sf001)["assignment_lookup"].collect() if (r.category or "").strip() and r.assignment_name is not None}
    rows = jobs.activity_name_suggestions(spark, sf001).collect()
    assert len(rows) == jobs.unmapped_activity_names(spark, sf001).count() and any(r.suggestions for r in rows)
    for name, found, suggestions in rows:
        distances = {k: distance(plain(name), plain(k)) for k in known}
        least = min(distances.values())
        assert (found, suggestions) == ((least, sorted(k for k, d in distances.items() if d == least)) if least <= 2 else (None, []))


def test_load_anomalies_equal_a_plain_baseline(spark, sf001):
    loads = Counter(r.loaded_at.date() for r in Inputs(spark, sf001)["activities"].select("loaded_at").collect())
    first, last, want = min(loads), max(loads), []
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        earlier = [loads[day - dt.timedelta(weeks=w)] for w in range(1, 9) if day - dt.timedelta(weeks=w) >= first]
        if len(earlier) == 8:
            expected = median(earlier)
            deviation = max(1, median(abs(n - expected) for n in earlier))
            if abs(loads[day] - expected) > 8 * deviation:
                want.append((day, loads[day], expected, deviation, "low" if loads[day] < expected else "high"))
    assert sorted(tuple(r) for r in jobs.load_anomalies(spark, sf001).collect()) == want


def test_a_missing_load_day_is_noticed(spark):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(100) for _ in range(10 + i % 3) if i != 90]
    rows = load_anomalies(spark.createDataFrame([(d,) for d in days], "loaded_at timestamp_ntz")).collect()
    assert [(r.load_date, r.rows, r.kind) for r in rows] == [(dt.date(2024, 3, 31), 0, "low")]


def test_white_space_around_dates_is_ignored(spark):
    rows = spark.createDataFrame([("\t1/2/2024\n",), (" 2024-01-02 \r\n",), (" \t",)], "d string")
    dates = [r[0] for r in rows.select(parse_free_date(rows.d, ("M/d/yyyy", "yyyy-MM-dd"))).collect()]
    assert dates == [dt.date(2024, 1, 2)] * 2 + [None]
