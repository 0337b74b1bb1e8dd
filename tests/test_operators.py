"""Generic operators on small hand-built tables, including NULLs and ties."""

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import add_years, parse_free_date, shift_hours, whole_days_between
from cohortlens.functions.predicates import passes_email_rule
from cohortlens.functions.text import parse_decimal, snake_case
from cohortlens.operators.graph import connected_components
from cohortlens.operators.grouping import first_per_group, label_counts, order_key, ordered_distinct
from cohortlens.operators.joins import exclude_not_in
from cohortlens.operators.ordering import global_row_number, with_rank
from cohortlens.operators.sessions import session_summary, sessionize


def test_first_per_group_orders_nulls_last_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (None, 1, "e")],
        "k long, v long, tag string",
    )
    out = first_per_group(df, ["k"], [F.col("v").asc_nulls_last()])
    assert sorted(out.select("k", "tag").collect()) == [(1, "c"), (2, "d")]


def test_ordered_distinct_keeps_first_appearance_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, 3, "x"), (1, 1, "y"), (1, 2, "x"), (1, 4, None), (1, None, "z")],
        "k long, o long, v string",
    ).repartition(3)
    out = df.groupBy("k").agg(
        ordered_distinct(order_key(F.col("o")), F.col("v"), skip_nulls=True).alias("vs")
    ).first()
    assert out.vs == ["y", "x", "z"]


def test_label_counts_gives_null_for_zero_and_a_column_per_label(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (2, "B")], "k long, c string")
    out = {r.k: r for r in label_counts(df, "k", "c", [("A", "a_n"), ("B", "b_n"), ("C", "c_n")]).collect()}
    assert (out[1].a_n, out[1].b_n, out[1].c_n) == (2, 1, None)
    assert (out[2].a_n, out[2].b_n) == (None, 1)


def test_exclude_not_in_follows_sql_null_rules(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    plain = spark.createDataFrame([(2,)], "x long")
    with_null = spark.createDataFrame([(2,), (None,)], "x long")
    assert sorted(r.id for r in exclude_not_in(rows, "id", plain, "x").collect()) == [1, 3]
    assert exclude_not_in(rows, "id", with_null, "x").count() == 0


def test_global_row_number_matches_a_sort(spark):
    ids = random.Random(7).sample(range(100000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "student_id long").repartition(5)
    out = global_row_number(df, F.col("student_id").desc(), "rank", partitions=4)
    got = sorted((r["rank"], r.student_id) for r in out.collect())
    assert got == list(enumerate(sorted(ids, reverse=True), start=1))


def test_scalar_helpers(spark):
    row = spark.createDataFrame(
        [("1/15/2023", " 2024-02-29 ", " 152 ", "n/a", "152.0", "a.b@qa-one.test.qa-two.test")],
        "a string, b string, c string, d string, e string, m string",
    ).select(
        parse_free_date(F.col("a"), ["M/d/yyyy", "yyyy-MM-dd"]).alias("a"),
        add_years(parse_free_date(F.col("b"), ["M/d/yyyy", "yyyy-MM-dd"]), 5).alias("b5"),
        parse_decimal(F.col("c")).alias("c"), parse_decimal(F.col("d")).alias("d"),
        parse_decimal(F.col("e")).alias("e"),
        passes_email_rule(F.col("m"), ["qa-one.test", "qa-two.test"]).alias("keep_both"),
        passes_email_rule(F.lit("x@qa-one.test"), ["qa-one.test", "qa-two.test"]).alias("keep_one"),
        passes_email_rule(F.lit(None).cast("string"), ["qa-one.test"]).alias("keep_null"),
        shift_hours(F.lit(dt.datetime(2024, 1, 1, 3, 0)).cast("timestamp_ntz"), -5).alias("shifted"),
        whole_days_between(F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz"),
                           F.lit(dt.datetime(2024, 1, 2, 1)).cast("timestamp_ntz")).alias("neg"),
    ).first()
    assert row.a == dt.date(2023, 1, 15)
    assert row.b5 == dt.date(2029, 2, 28)
    assert (row.c, row.d, row.e) == (152.0, None, 152.0)
    assert (row.keep_both, row.keep_one, row.keep_null) == (False, True, False)
    assert row.shifted == dt.datetime(2023, 12, 31, 22, 0)
    assert row.neg == -2
    assert snake_case("Practice Test") == "practice_test"


def _sessions_by_hand(events, gap):
    out = []
    by_key = {}
    for k, s, e in events:
        by_key.setdefault(k, []).append((s, e))
    for k, evs in by_key.items():
        evs.sort()
        cur = None
        for s, e in evs:
            if cur is None or s > cur[2] + gap:
                if cur:
                    out.append(tuple(cur))
                cur = [k, s, e, 1]
            else:
                cur[2] = max(cur[2], e)
                cur[3] += 1
        out.append(tuple(cur))
    return sorted(out)


def test_sessionize_matches_a_sequential_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1, 22, 0)
    events = []
    for k in (1, 2):
        t = base
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 20, 29, 31, 45, 200, 900]))
            # Made-up odd rows: some completions precede their start.
            events.append((k, t, t + dt.timedelta(minutes=rnd.choice([-40, 0, 10, 25, 60]))))
    df = spark.createDataFrame(events, "k long, s timestamp_ntz, e timestamp_ntz")
    got = sorted(tuple(r) for r in session_summary(sessionize(df, "k", "s", "e", 30), "k", "s", "e").collect())
    assert got == _sessions_by_hand(events, dt.timedelta(minutes=30))


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 61))
    links = [(n, f"k{rnd.randrange(40)}") for n in nodes for _ in range(rnd.choice([0, 1, 1, 2]))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for _, group in itertools.groupby(sorted(links, key=lambda p: p[1]), key=lambda p: p[1]):
        members = [n for n, _ in group]
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = sorted((n, min(c)) for c in comp.values() for n in c)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(links, "node long, key string"), "node", "key",
    )
    assert sorted(tuple(r) for r in got.collect()) == want


def test_ranks_of_a_large_table_are_complete_when_written(spark, scratch_dir):
    rows = spark.range(200_000).select((F.col("id") * 7 % 1_000_003).alias("student_id"), F.repeat(F.lit("x"), 200).alias("wide"))
    with_rank(rows, "student_id", "rank").write.parquet(f"{scratch_dir}/ranked")
    back = spark.read.parquet(f"{scratch_dir}/ranked")
    found = back.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(found) == (1, 200_000, 200_000)
    order = Window.orderBy(F.desc("student_id"))
    assert back.withColumn("place", F.row_number().over(order)).where("place <> rank").count() == 0


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).select(F.col("id").alias("person"))
    links = nodes.select("person", F.explode(F.array("person", F.col("person") + 1)).alias("key"))
    out = connected_components(nodes, links, "person", "key")
    assert out.count() == 300 and out.where("component <> 0").count() == 0
