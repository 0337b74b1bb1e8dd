"""The activity table kept from its change log, and migrated scores, against plain Python over the same rows."""

import datetime as dt
import random

import pytest

from cohortlens import jobs
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Inputs

D = dt.datetime
FIELDS = ("activity_id", "history_db_id", "enrollment_id", "activity_name", "activity_type", "status", "date_created", "date_completed")


def after_changes(activities, changes):
    """Attempts after the latest known change of each, one change at a time."""
    table = {(r.activity_id, r.history_db_id): r.asDict() for r in activities}
    latest = {}
    for c in changes:
        key = (c.activity_id, c.history_db_id)
        if c.operation in ("upsert", "delete") and None not in key:
            latest[key] = max(latest.get(key, c), c, key=lambda x: (x.change_no, x.delivery_no))
    for key, c in latest.items():
        if c.operation == "delete":
            table.pop(key, None)
        else:
            row = table.setdefault(key, {"activity_id": key[0], "history_db_id": key[1], "activity_type": None})
            row.update({f: c[f] for f in ("enrollment_id", "activity_name", "status", "date_created", "date_completed")})
    return {tuple(r[f] for f in FIELDS) for r in table.values()}


def test_change_log_of_the_test_tables(spark, sf001):
    inputs = Inputs(spark, sf001)
    got = [tuple(r) for r in jobs.activity_change_merge(spark, sf001).collect()]
    want = after_changes(inputs["activities"].collect(), inputs["activity_changes"].collect())
    assert len(got) == len(want) and set(got) == want


@pytest.fixture(scope="module")
def made_up_changes():
    # Made-up changes: out of order, repeated, with ties, unknown operations and unknown attempts.
    rng, out = random.Random(2), []
    for delivery in range(1, 121):
        number, attempt = rng.randint(1, 60), rng.randint(1, 25)
        operation = rng.choice(["upsert", "upsert", "upsert", "delete", "Upsert", None])
        values = (None,) * 5 if operation == "delete" else (rng.choice([5, None]), f"name {delivery}", "completed", D(2024, 1, 1), None)
        out.append((delivery, D(2024, 3, 1) + dt.timedelta(hours=delivery), number, D(2024, 2, 1), operation, attempt, "21", *values))
    out.append((121, D(2024, 3, 9), 99, D(2024, 2, 1), "upsert", None, "21", 1, "no key", None, None, None))
    return out


def test_migration_of_the_test_tables(spark, sf001, scratch_dir):
    from cohortlens.plans import migration

    inputs = Inputs(spark, sf001)
    read = {(r.activity_id, r.history_db_id, r.score_name): r.score_value for r in jobs.unified_scores(spark, sf001).where(
        "store = 'legacy' and score_value is not null").collect()}
    copies = {}
    for r in sorted(inputs["migrated_scores"].collect(), key=lambda r: (r.migrated_at, r.score_id)):
        copies[r.activity_id, r.history_db_id, r.score_name] = r.score_value
    want = set()
    for key in read.keys() | copies.keys():
        action = "added" if key not in copies else "unverified" if key not in read else "kept" if copies[key] == read[key] else "corrected"
        want.add((*key, read.get(key, copies.get(key)), action))
    got = [tuple(r) for r in jobs.score_store_migration(spark, sf001, f"{scratch_dir}/first", D(2027, 1, 1)).collect()]
    assert len(got) == len(want) and set(got) == want and len({r[-1] for r in got}) == 4

    moved = spark.read.parquet(f"{scratch_dir}/first/scores")
    assert moved.columns == inputs["migrated_scores"].columns
    assert moved.select("score_id").distinct().count() == moved.count() == len(want)
    again = migration.migrate_scores(inputs["legacy_scores"], moved, D(2027, 1, 2), f"{scratch_dir}/second").collect()
    assert {tuple(r)[:-1] for r in again} == {r[:-1] for r in want} and {r.action for r in again} == {"kept", "unverified"}
    aside = spark.read.parquet(f"{scratch_dir}/first/unreadable")
    assert aside.count() > 0 and aside.where("score_value rlike '^ *[0-9.]+ *$'").count() == 0


def test_erasure_looks_up_once_what_belongs_to_the_persons(spark, scratch_dir, monkeypatch):
    from cohortlens.plans import erasure

    ids = {"person_id": 1, "student_id": 5, "enrollment_id": 2, "activity_id": 3, "history_db_id": "21"}
    others = {"person_id": 11, "student_id": 15, "enrollment_id": 12, "activity_id": 13, "history_db_id": "21"}
    for name in erasure.ERASED_TABLES:
        rows = [tuple(person.get(column) for column in SCHEMAS[name].names) for person in (ids, others)]
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/tables/{name}.parquet")
    erase_rows, read = erasure.erase_rows, []

    def noted(session, table, keys, destinations):
        read.extend(keys.inputFiles())
        return erase_rows(session, table, keys, destinations)

    monkeypatch.setattr(erasure, "erase_rows", noted)
    found = erasure.erase_persons(spark, f"{scratch_dir}/tables", spark.createDataFrame([(1,)], "person_id bigint")).collect()
    assert {tuple(r) for r in found} == {(name, 1, 1) for name in erasure.ERASED_TABLES}
    # The tables are compared with stored keys, and not with joins of the tables that are being rewritten.
    assert read and not [file for file in read if f"{scratch_dir}/tables" in file]
