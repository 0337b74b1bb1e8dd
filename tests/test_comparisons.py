"""Scores as of each activity, waiting times and matched gains, against plain Python over the same rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.asof import latest_before
from cohortlens.plans.matching import matched_activity_gain
from cohortlens.sources.tables import Inputs

D = dt.datetime


def test_latest_before_equals_looking_at_every_mark(spark):
    rng, start = random.Random(1), D(2024, 1, 1)
    times = [start + dt.timedelta(hours=6 * h) for h in range(40)]
    rows = [(rng.choice([1, 2, 2, 2, 3]), i, rng.choice(times)) for i in range(300)]
    marks = [(rng.choice([1, 2, 2, 4]), rng.randint(1, 3), rng.choice([*times, None])) for _ in range(60)]
    got = latest_before(spark.createDataFrame(rows, "k int, i int, t timestamp_ntz"), spark.createDataFrame(marks, "k int, v int, at timestamp_ntz"),
                        "k", "t", "at", ["v", "at"], [F.desc("v")])
    assert got.columns == ["k", "i", "t", "v", "at"]
    want = []
    for k, i, t in rows:
        earlier = [(at, v) for key, v, at in marks if key == k and at is not None and at < t]
        at, v = max(earlier, default=(None, None))
        want.append((k, i, t, v, at))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_each_activity_has_the_score_reached_before_it(spark, sf001):
    scores = defaultdict(list)
    for r in jobs.score_extract(spark, sf001).collect():
        if None not in (r.date_completed, r.score_value):
            last = (r.date_completed, -r.activity_id, r.score_name, r.score_value)
            scores[r.student_id].append((last, (r.activity_name, r.score_value, r.date_completed)))
    want = set()
    for r in jobs.eligible_rows(spark, sf001).collect():
        if None not in (r.student_id, r.date_created):
            earlier = [s for s in scores[r.student_id] if s[0][0] < r.date_created]
            found = max(earlier, default=(None, (None, None, None)))[1]
            want.add((r.student_id, r.sequence_id, r.sequence_name, r.date_created, *found))
    got = [tuple(r) for r in jobs.score_as_of_activity(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[4] for r in got)


def test_share_without_practice_test_counts_who_left_early(spark, sf001):
    now = Inputs(spark, sf001)["activities"].agg(F.max("loaded_at")).first()[0]
    tests = defaultdict(list)
    for r in jobs.eligible_rows(spark, sf001).collect():
        name = (r.sequence_name or "").lower()
        digits = name[len(name.rstrip("0123456789")):]
        if r.date_completed is not None and len(digits) >= 3 and "exam" in name[:-3]:
            tests[r.student_id].append(r.date_completed)
    stops = []
    for r in jobs.student_profile(spark, sf001).collect():
        end = min(r.enroll_exp_date or now, now)
        if r.enroll_start_date is not None and r.enroll_start_date <= end:
            inside = [t for t in tests[r.student_id] if r.enroll_start_date <= t <= end]
            stops.append(((min(inside, default=end) - r.enroll_start_date).days // 7, bool(inside)))
    share, want = 1.0, []
    for week in range(max(w for w, _ in stops) + 1):
        at_risk, first = sum(w >= week for w, _ in stops), sum(t for w, t in stops if w == week)
        share *= 1 - first / at_risk
        want.append((week, at_risk, first, pytest.approx(share)))
    got = sorted(tuple(r) for r in jobs.time_to_first_practice_test(spark, sf001).collect())
    assert got == want and got[-1][3] < 1


def penalised_fit(x, y):
    """Intercept and coefficients by plain gradient steps with curvature, one student at a time."""
    b = np.zeros(3)
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ b))
        slope = x.T @ (y - p) - np.array([0, 1, 1]) * b
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0, 1, 1]), slope) * 0.7
    return b


def matched_by_hand(students, did):
    out = {}

    def scaled(v):
        return (v - v.mean()) / v.std() if v.std() > 1e-9 else np.zeros(len(v))

    ids = sorted(students)
    score, gain = (np.array([students[s][i] for s in ids], dtype=float) for i in (0, 1))
    for name in {a for names in did.values() for a in names}:
        y = np.array([name in did[s] for s in ids], dtype=float)
        if y.all():
            continue
        others = np.array([len(did[s] - {name}) for s in ids], dtype=float)
        x = np.column_stack([np.ones(len(ids)), scaled(score), scaled(others)])
        p = 1 / (1 + np.exp(-x @ penalised_fit(x, y)))
        w, v = y * (1 - p), (1 - y) * p
        out[name] = ((w @ gain) / w.sum() - (v @ gain) / v.sum(), score[y == 1].mean() - score[y == 0].mean(), (w @ score) / w.sum() - (v @ score) / v.sum())
    return out


def test_matched_gain_equals_fitting_each_activity(spark):
    rng = random.Random(2)
    students = {i: (rng.randint(120, 160), rng.randint(-5, 20)) for i in range(150)}
    did = {i: {a for a in "abcdef" if rng.random() < (0.1 + (students[i][0] - 120) / 60)} | {"all"} for i in students}
    did[0] = {"all"}
    got = matched_activity_gain(
        spark.createDataFrame([(i, float(s), float(g)) for i, (s, g) in students.items()], "student_id long, score double, gain double"),
        spark.createDataFrame([(i, a) for i, names in did.items() for a in names], "student_id long, activity_name string"))
    want = matched_by_hand(students, did)
    rows = {r.sequence_name: tuple(r)[1:] for r in got.collect()}
    assert set(rows) == set(want) == set("abcdef")
    for name, values in want.items():
        assert rows[name] == pytest.approx(values, abs=1e-6)
        assert math.fabs(values[2]) < math.fabs(values[1])


def test_matched_gain_has_the_activities_of_the_plain_comparison(spark, sf001):
    plain = {r.sequence_name for r in jobs.activity_score_gain(spark, sf001).collect() if r.students_without}
    rows = jobs.matched_activity_gain(spark, sf001).collect()
    assert {r.sequence_name for r in rows} == plain and all(math.isfinite(r.gain_difference) for r in rows)
