"""Students of any period, study paths and recommendations, against plain Python over the same rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import paths, periods

D = dt.datetime


def test_students_of_every_span_of_months(spark, sf001, scratch_dir):
    active = defaultdict(set)
    days = defaultdict(set)
    for r in jobs.eligible_rows(spark, sf001).collect():
        if None not in (r.student_id, r.date_completed):
            days[r.date_completed.date(), r.product_code].add(r.student_id)
            for code in (r.product_code, None):
                active[code, r.date_completed.date().replace(day=1)].add(r.student_id)
    months = defaultdict(list)
    for code, month in sorted(active, key=lambda k: k[1]):
        months[code].append(month)
    want = {}
    for code, known in months.items():
        for i, first in enumerate(known):
            students = set()
            for last in known[i:]:
                students |= active[code, last]
                want[code, first, last] = len(students)
    path = f"{scratch_dir}/summaries"
    got = {(r.product_code, r.first_month, r.last_month): r.students for r in jobs.students_by_any_period(spark, sf001, path).collect()}
    assert got == want and len(got) > 100

    summaries = spark.read.parquet(path)
    span, codes = (dt.date(2024, 2, 11), dt.date(2024, 5, 3)), sorted({c for _, c in days})[:2]
    inside = [s for (day, code), s in days.items() if span[0] <= day <= span[1] and code in codes]
    assert periods.students_in_span(summaries, *span, codes).first().students == len(set().union(*inside)) > 0
    assert periods.students_in_span(summaries, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).first().students == 0


def test_large_counts_stay_within_five_percent(spark):
    rows = spark.range(300_000).selectExpr("id % 120000 student_id", "'P' product_code",
                                           "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id % 100) date_completed")
    got = periods.students_by_months(periods.active_student_summaries(rows)).where("product_code is null").collect()
    exact = {(a, b): rows.where(f"month(date_completed) between {a} and {b}").select("student_id").distinct().count() for a, b in [(1, 1), (1, 4), (2, 3)]}
    for (a, b), n in exact.items():
        students = next(r.students for r in got if (r.first_month.month, r.last_month.month) == (a, b))
        assert students == pytest.approx(n, rel=0.05)


def brute_paths(exams, first, min_score, min_share):
    """Every path grown by one activity at a time, each with the students who followed it."""
    times = {s: {n: t for n, t in first[s].items() if t < end} for s, (end, _) in exams.items()}
    good = {s for s, (_, score) in exams.items() if score >= min_score}

    def follow(path, students):
        return {s for s in students if all(n in times[s] for n in path) and all(times[s][a] < times[s][b] for a, b in zip(path, path[1:]))}

    names = {n for t in times.values() for n in t}
    out, layer = set(), {(n,): follow((n,), good) for n in names}
    while layer:
        longer = {(*p, n): follow((*p, n), who) for p, who in layer.items() for n in names - set(p)}
        layer = {p: who for p, who in longer.items() if len(who) >= 3 and len(who) / len(good) >= min_share}
        others = exams.keys() - good
        out |= {(p, len(who), len(who) / len(good), len(follow(p, others)) / len(others) if others else None) for p, who in layer.items()}
    return out


def test_study_paths_of_made_up_students(spark):
    rng, start = random.Random(3), D(2024, 1, 1)
    first, exams = defaultdict(dict), {}
    for s in range(40):
        exams[s] = (start + dt.timedelta(days=rng.randint(5, 9)), rng.choice([140.0, 155.0, 160.0]))
        for name in "abcdef":
            if rng.random() < 0.8:
                first[s][name] = start + dt.timedelta(days=rng.randint(0, 8))  # often the same day
    done = spark.createDataFrame([(s, n, t) for s, v in first.items() for n, t in v.items()],
                                 "student_id long, sequence_name string, date_completed timestamp_ntz")
    schema = "student_id long, final_date_created timestamp_ntz, final_score_value double"
    finals = spark.createDataFrame([*((s, *v) for s, v in exams.items()), (90, None, 170.0), (91, start, None)], schema)
    for min_score, min_share in ((155, 0.02), (155, 0.2), (100, 0.1), (999, 0.02)):
        got = {(tuple(r.path), r.students, r.share, r.other_share) for r in paths.common_study_paths(finals, done, min_score, min_share).collect()}
        want = brute_paths(exams, first, min_score, min_share) if min_score < 999 else set()
        assert got == want
        if (min_score, min_share) == (155, 0.02):
            assert max(len(p) for p, *_ in got) >= 3
    assert paths.common_study_paths(finals.limit(0), done).collect() == []


def test_study_paths_of_the_test_tables(spark, sf001):
    first, exams = defaultdict(dict), {}
    for r in jobs.first_completions(spark, sf001).collect():
        first[r.student_id][r.sequence_name] = r.date_completed
    for r in jobs.milestone_scores(spark, sf001).collect():
        if None not in (r.final_score_value, r.final_date_created):
            exams[r.student_id] = (r.final_date_created, r.final_score_value)
    got = {(tuple(r.path), r.students, r.share, r.other_share) for r in jobs.common_study_paths(spark, sf001).collect()}
    assert got == brute_paths(exams, first, 155, 0.02) and got


def test_recommendations_name_what_is_left(spark, sf001, scratch_dir):
    done = defaultdict(dict)
    for r in jobs.first_completions(spark, sf001).collect():
        done[r.student_id][r.sequence_name] = r.date_completed
    catalogue = {n for v in done.values() for n in v}
    got = defaultdict(list)
    for r in sorted(jobs.next_activity_recommendations(spark, sf001, f"{scratch_dir}/quality").collect()):
        got[r.student_id].append((r.rank, r.sequence_name))
    for s, names in done.items():
        left = catalogue - names.keys()
        assert [rank for rank, _ in got[s]] == list(range(1, min(10, len(left)) + 1))
        assert len({n for _, n in got[s]} & left) == len(got[s])

    held = {s: max((t, n) for n, t in v.items())[1] for s, v in done.items() if len(v) >= 2}
    popular = Counter(n for s, v in done.items() for n in v if held.get(s) != n)
    order = sorted(popular, key=lambda n: (-popular[n], n))
    named = sum(n in [o for o in order if o == n or o not in done[s]][:10] for s, n in held.items())
    quality = spark.read.parquet(f"{scratch_dir}/quality").first()
    assert quality.students == len(held) and quality.popular_share == pytest.approx(named / len(held))


def test_recommendations_follow_similar_students(spark):
    # Made-up students of two courses; each has done most activities of their own.
    rng, rows = random.Random(5), []
    for s in range(200):
        course = "ab"[s % 2]
        rows += [(s, f"{course}{i}") for i in rng.sample(range(20), 14)]
    first = spark.createDataFrame(rows, "student_id long, sequence_name string")
    got = paths.next_activities(first, 6).collect()
    assert len(got) == 1200
    assert sum(r.sequence_name[0] == "ab"[r.student_id % 2] for r in got) >= 1180
    assert paths.next_activities(first.limit(0)).collect() == []
