"""Data-quality checks on the inputs and the configuration, for their owners.

Each check is an ordinary aggregation or anti join over the full tables and
returns the offending keys with counts, so problems are visible before they
silently change the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, ReportConfig
from cohortlens.functions.dates import parse_free_date, whole_days_between, whole_hours_between
from cohortlens.functions.predicates import in_codes
from cohortlens.functions.text import blank_to_null
from cohortlens.operators.edits import close_texts
from cohortlens.operators.grouping import repeats_together
from cohortlens.operators.overlaps import overlap_summary
from cohortlens.plans.cohorts import cancelled_enrollments, in_window, test_account_filter
from cohortlens.plans.extracts import unified_scores
from cohortlens.plans.settings import ResolvedConfig
from cohortlens.sources.schemas import RAW_TABLES, REQUIRED_COLUMNS
from cohortlens.sources.tables import Inputs


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def quarantined_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows leaving a promised-filled column NULL."""
    return df.where(_any_null(REQUIRED_COLUMNS[table]))


def load_counts(df: DataFrame, table: str) -> DataFrame:
    """rows_read, rows_quarantined and rows_repeated of one table in one pass per shape.

    Repeats are counted per group of identical rows (n equal rows add n - 1).
    """
    bad = _any_null(REQUIRED_COLUMNS[table])
    groups = repeats_together(df).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("n"), F.max(bad.cast("int")).alias("bad")
    )
    return groups.agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(F.col("bad") == 1, F.col("n")).otherwise(0)).alias("rows_quarantined"),
        F.sum(F.col("n") - 1).alias("rows_repeated"),
    ).select(
        F.lit(table).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows_read", "rows_quarantined", "rows_repeated")],
    )


def input_load_validation(inputs: Inputs, quarantine_dir: str | None = None,
                          tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per raw table, rows read, quarantined and repeated.

    Loading through ``inputs`` checks every file against its declared schema
    first and fails before any output. With ``quarantine_dir`` the quarantined
    rows of each table are written aside there, replacing earlier ones.
    """
    frames = {t: inputs[t] for t in tables}
    if quarantine_dir:
        for t, df in frames.items():
            quarantined_rows(df, t).write.mode("overwrite").parquet(f"{quarantine_dir}/{t}")
    return reduce(lambda a, b: a.unionByName(b), [load_counts(df, t) for t, df in frames.items()])


def config_validation(inputs: Inputs, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Problems in the hand-kept configuration tables, one row per (table, row, problem)."""
    pl = inputs["product_lists"]
    active = F.col("active") == 1
    code = F.col("product_code")
    problems = []

    def add(df: DataFrame, table: str, problem: str) -> None:
        problems.append(df.select(F.lit(table).alias("table_name"), F.col("row_no").cast("int"),
                                  F.lit(problem).alias("problem")))

    add(pl.where(code.isNull()), "product_lists", "null_code")
    earlier = Window.partitionBy("list_name", "product_code").orderBy("row_no")
    act = pl.where(active & code.isNotNull())
    add(act.withColumn("k", F.row_number().over(earlier)).where(F.col("k") > 1), "product_lists",
        "repeated_code")
    primary_codes = act.where(F.col("list_name") == "primary").select("product_code").distinct()
    add(act.where(F.col("list_name") == "companion").join(primary_codes, "product_code", "left_semi"),
        "product_lists", "code_on_both_lists")
    norm = F.upper(F.trim(code))
    before = Window.partitionBy("__norm").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    variants = pl.where(code.isNotNull()).withColumn("__norm", norm).withColumn(
        "__earlier", F.collect_set("product_code").over(before)
    )
    add(variants.where(F.exists("__earlier", lambda x: x != F.col("product_code"))), "product_lists",
        "case_variant")
    add(pl.where(~F.coalesce(active, F.lit(False))), "product_lists", "inactive")
    add(pl.where(active & (F.col("list_name") == "primary")
                 & blank_to_null(F.col("destination_id")).isNull()),
        "product_lists", "missing_destination")
    lk = inputs["assignment_lookup"]
    first_name = Window.partitionBy("assignment_name").orderBy("row_no")
    add(lk.where(F.col("assignment_name").isNotNull()).withColumn("k", F.row_number().over(first_name))
        .where(F.col("k") > 1), "assignment_lookup", "repeated_assignment")
    add(lk.where(F.col("assignment_name").isNotNull() & blank_to_null(F.col("category")).isNull()),
        "assignment_lookup", "blank_category")
    dw = inputs["date_window"].orderBy("row_no").limit(1)
    add(dw.where(parse_free_date(F.col("window_start"), config.window_date_formats).isNull()),
        "date_window", "bad_window")
    return reduce(lambda a, b: a.unionByName(b), problems)


def activity_dedup(inputs: Inputs) -> DataFrame:
    """Distinct rows of the activity table: exact reload copies appear once."""
    return repeats_together(inputs["activities"]).distinct()


def orphan_activities(inputs: Inputs) -> DataFrame:
    """Activity rows whose enrollment is NULL or unknown to purchases."""
    acts = inputs["activities"].select("activity_id", "history_db_id", "enrollment_id")
    known = inputs["purchases"].select("enrollment_id").distinct()
    unknown = acts.where(F.col("enrollment_id").isNotNull()).join(known, "enrollment_id", "left_anti")
    return acts.where(F.col("enrollment_id").isNull()).withColumn(
        "reason", F.lit("null_enrollment")
    ).unionByName(unknown.select("activity_id", "history_db_id", "enrollment_id",
                                 F.lit("unknown_enrollment").alias("reason")))


def late_loaded_activities(inputs: Inputs, max_lag_hours: int = 48) -> DataFrame:
    """Activity rows loaded more than ``max_lag_hours`` after they happened."""
    acts = inputs["activities"].select(
        "activity_id", "history_db_id",
        F.coalesce("date_completed", "date_created").alias("event_time"), "loaded_at",
    )
    late = acts.where(F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("loaded_at"))
                      > F.lit(max_lag_hours * 3_600_000_000))
    return late.withColumn("lag_hours", whole_hours_between(F.col("loaded_at"), F.col("event_time")))


def score_store_reconciliation(inputs: Inputs, score_name: str = "scaledScore") -> DataFrame:
    """Scaled scores of attempts present in both stores, compared."""
    scores = unified_scores(inputs).where(F.col("score_name") == score_name)
    per = scores.groupBy("activity_id", "history_db_id").agg(
        F.max(F.when(F.col("store") == "legacy", F.lit(1))).alias("in_legacy"),
        F.max(F.when(F.col("store") == "current", F.lit(1))).alias("in_current"),
        F.max(F.when(F.col("store") == "legacy", F.col("score_value"))).alias("legacy_value"),
        F.max(F.when(F.col("store") == "current", F.col("score_value"))).alias("current_value"),
    ).where((F.col("in_legacy") == 1) & (F.col("in_current") == 1))
    both = F.col("legacy_value").isNotNull() & F.col("current_value").isNotNull()
    return per.select(
        "activity_id", "history_db_id", "legacy_value", "current_value",
        F.when(both & (F.col("legacy_value") == F.col("current_value")), "match")
        .when(both, "mismatch").otherwise("missing").alias("status"),
    )


def rescored_attempts(inputs: Inputs) -> DataFrame:
    """Attempt and score-name keys carried more than once in the current store."""
    return inputs["scores"].groupBy("activity_id", "history_db_id", "score_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("score_value").alias("distinct_values"),
        F.min("score_value").alias("min_value"),
        F.max("score_value").alias("max_value"),
    ).where(F.col("versions") >= 2)


def shared_student_ids(inputs: Inputs) -> DataFrame:
    """Student numbers carried by two or more person profiles."""
    return inputs["persons"].where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.sort_array(F.collect_set("person_id")).alias("person_ids")
    ).withColumn("person_count", F.size("person_ids").cast("long")).where(F.col("person_count") >= 2)


def activities_without_completion(cohort: DataFrame, inputs: Inputs, completed: str) -> DataFrame:
    """Strict-cohort enrollments with no completed activity, with their other attempts counted."""
    enrollments = cohort.groupBy("enrollment_id").agg(
        F.first("student_id").alias("student_id"), F.first("product_code").alias("product_code")
    )
    acts = inputs["activities"].where(F.col("enrollment_id").isNotNull())
    per = acts.groupBy("enrollment_id").agg(
        F.count(F.when(F.col("status") == completed, F.lit(1))).alias("done"),
        F.count(F.when(F.col("status").isNull() | (F.col("status") != completed), F.lit(1))).alias("started"),
    )
    joined = enrollments.join(per, "enrollment_id", "left")
    return joined.where(F.coalesce(F.col("done"), F.lit(0)) == 0).select(
        "enrollment_id", "student_id", "product_code",
        F.coalesce(F.col("started"), F.lit(0)).cast("long").alias("started_count"),
    )


def unmapped_activity_names(eligible: DataFrame, inputs: Inputs) -> DataFrame:
    """Activity names in eligible rows that no lookup row maps to a category."""
    mapped = inputs["assignment_lookup"].where(blank_to_null(F.col("category")).isNotNull()).select(
        F.col("assignment_name").alias("sequence_name")
    ).distinct()
    names = eligible.where(F.col("sequence_name").isNotNull()).join(
        F.broadcast(mapped), "sequence_name", "left_anti"
    )
    return names.groupBy("sequence_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("student_id").alias("students")
    )


def activity_name_suggestions(names: DataFrame, inputs: Inputs, max_distance: int = 2) -> DataFrame:
    """The lookup names that each activity name was probably meant to be.

    Suggested are the categorised lookup names with the fewest typing errors between them and the name, up to
    ``max_distance``; case and surrounding white space don't count. Names without any get an empty list.
    """
    known = inputs["assignment_lookup"].where(blank_to_null(F.col("category")).isNotNull()).select("assignment_name").distinct()
    meant = close_texts(names.select("sequence_name"), known, "sequence_name", "assignment_name", max_distance)
    closest = meant.groupBy("sequence_name", "distance").agg(F.array_sort(F.collect_list("assignment_name")).alias("names")).groupBy(
        "sequence_name").agg(F.min(F.struct("distance", "names")).alias("best"))
    return names.select("sequence_name").join(closest, "sequence_name", "left").select(
        "sequence_name", "best.distance", F.coalesce("best.names", F.array().cast("array<string>")).alias("suggestions"))


def load_anomalies(activities: DataFrame, weeks: int = 8, factor: float = 8) -> DataFrame:
    """Days on which far fewer or more activity rows were loaded than on the same weekday before.

    Expected is the median of the last ``weeks`` such days, and a day stands out by more than ``factor`` times
    their median deviation, so single odd days in the past don't blur the picture.
    """
    counts = activities.where(F.col("loaded_at").isNotNull()).groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"))
    # From here on there is one row per day.
    days = counts.agg(F.min("load_date").alias("a"), F.max("load_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("load_date")).join(counts, "load_date", "left").na.fill(0)
    before = Window.partitionBy(F.weekday("load_date")).orderBy("load_date").rowsBetween(-weeks, -1)
    usual = days.withColumn("earlier", F.collect_list("rows").over(before)).where(F.size("earlier") >= weeks)
    usual = usual.withColumn("expected", _median(F.col("earlier"))).withColumn(
        "deviation", F.greatest(_median(F.transform("earlier", lambda n: F.abs(n - F.col("expected")))), F.lit(1.0)))
    return usual.where(F.abs(F.col("rows") - F.col("expected")) > factor * F.col("deviation")).select(
        "load_date", "rows", "expected", "deviation", F.when(F.col("rows") < F.col("expected"), "low").otherwise("high").alias("kind"))


def _median(values: F.Column) -> F.Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / F.lit(2.0)


def pre_enrollment_completions(eligible: DataFrame) -> DataFrame:
    """Per student, completions dated before their own enrollment started."""
    early = eligible.where(
        F.col("student_id").isNotNull() & (F.col("date_completed") < F.col("enroll_start_date"))
    )
    return early.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("early_rows"),
        F.count_distinct("sequence_name").alias("early_activities"),
        F.max(whole_days_between(F.col("enroll_start_date"), F.col("date_completed"))).alias("earliest_gap_days"),
    )


def class_rosters(cohort: DataFrame, students: DataFrame) -> DataFrame:
    """Per class code, strict-cohort students and how many of them are eligible."""
    rows = cohort.where(F.col("class_code").isNotNull())
    eligible_ids = students.withColumn("is_eligible", F.lit(1))
    per_student = rows.groupBy("class_code", "student_id").agg(
        F.min("class_start_date").alias("class_start_date")
    ).join(eligible_ids, "student_id", "left")
    return per_student.groupBy("class_code").agg(
        F.min("class_start_date").alias("class_start_date"),
        F.count("student_id").alias("students"),
        F.count(F.when(F.col("is_eligible") == 1, F.col("student_id"))).alias("eligible_students"),
    )


def test_user_scores(scores: DataFrame) -> DataFrame:
    """Per student, score rows flagged as possible test users."""
    flagged = F.coalesce(F.col("potential_test_user"), F.lit(False))
    return scores.where(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.count(F.when(flagged, F.lit(1))).alias("flagged_rows"),
        F.count_distinct(F.when(flagged, F.col("activity_name"))).alias("flagged_exams"),
        F.count(F.lit(1)).alias("total_rows"),
    ).where(F.col("flagged_rows") > 0)


def report_inclusion_audit(inputs: Inputs, rc: ResolvedConfig, enrollments: DataFrame) -> DataFrame:
    """Every enrollment in a listed product, with all the rules that keep it out of the student report.

    ``enrollments`` are those that count for the report.
    """
    s = rc.settings
    products = inputs["products"].where(in_codes(F.col("product_code"), rc.all_codes)).select(
        "product_id", "product_code")
    persons = inputs["persons"].select("person_id", "student_id").join(
        test_account_filter(inputs, s).distinct(), "person_id")
    cancelled = cancelled_enrollments(inputs, s).select("enrollment_id", F.lit(True).alias("cancelled"))
    access = inputs["course_access"].select("enrollment_id").distinct().withColumn("access", F.lit(True))
    holders = enrollments.where((F.col("cohort_rank") == 0) & F.col("student_id").isNotNull()).select(
        "student_id").distinct().withColumn("holder", F.lit(True))
    rows = (inputs["purchases"].join(products, "product_id").join(persons, "person_id", "left")
            .join(cancelled, "enrollment_id", "left").join(access, "enrollment_id", "left")
            .join(holders, "student_id", "left"))
    rules = {
        "cancelled": F.col("cancelled").isNotNull(),
        "email": ~F.coalesce("kept", F.lit(False)),
        "no_access": F.col("access").isNull(),
        "no_primary": ~in_codes(F.col("product_code"), rc.primary_codes) & F.col("holder").isNull(),
        "no_student": F.col("student_id").isNull(),
        "outside_window": ~F.coalesce(in_window(F.col("start_date"), rc), F.lit(False)),
        "status": F.col("status").isNull() | F.col("status").isin(list(s.excluded_statuses)),
    }
    reasons = F.filter(F.array(*[F.when(applies, name) for name, applies in rules.items()]), lambda r: r.isNotNull())
    return rows.select("enrollment_id", "student_id", "product_code", (F.size(reasons) == 0).alias("in_report"),
                       reasons.alias("reasons"))


def shared_account_detection(inputs: Inputs) -> DataFrame:
    """Enrollments with several attempts open at the same moment, as when a class shares one login."""
    attempts = inputs["activities"].where(
        F.col("enrollment_id").isNotNull() & (F.col("date_completed") > F.col("date_created"))
    ).select("enrollment_id", "activity_id", "history_db_id", "date_created", "date_completed").distinct()
    return overlap_summary(attempts, "enrollment_id", "date_created", "date_completed").select(
        "enrollment_id", F.col("intervals").alias("attempts"), F.col("overlapping").alias("overlapping_attempts"),
        "peak_open", "peak_at")
