"""Declared schemas of every input table and the columns each promises to fill."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DT = T.DateType()
_B = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "persons": _schema(
        ("person_id", _L), ("student_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S)
    ),
    "products": _schema(("product_id", _L), ("product_code", _S), ("product_name", _S)),
    "course_classes": _schema(("class_id", _L), ("class_code", _S), ("class_start_date", _DT)),
    "purchases": _schema(
        ("enrollment_id", _L), ("person_id", _L), ("product_id", _L), ("class_id", _L),
        ("status", _S), ("created_on", _TS), ("start_date", _TS), ("expiration_date", _TS),
        ("list_price", _D),
    ),
    "course_access": _schema(("access_id", _L), ("enrollment_id", _L), ("granted_on", _TS)),
    "purchase_transactions": _schema(
        ("transaction_id", _L), ("enrollment_id", _L), ("code", _S), ("amount", _D),
        ("created_on", _TS),
    ),
    "activities": _schema(
        ("activity_id", _L), ("enrollment_id", _L), ("history_db_id", _S), ("source_system", _S),
        ("template_id", _L), ("template_name", _S), ("activity_name", _S), ("activity_title", _S),
        ("activity_type", _S), ("activity_subtype", _S), ("status", _S), ("date_created", _TS),
        ("date_completed", _TS), ("potential_test_user", _B), ("total_items", _I),
        ("total_scored_items", _I), ("total_scored_items_answered", _I),
        ("total_scored_items_answered_correct", _I), ("total_scored_items_time_elapsed", _L),
        ("loaded_at", _TS),
    ),
    "scores": _schema(
        ("score_id", _L), ("activity_id", _L), ("history_db_id", _S), ("source_system", _S),
        ("score_name", _S), ("score_value", _D),
    ),
    "legacy_scores": _schema(
        ("activity_id", _L), ("history_db_id", _S), ("score_name", _S), ("score_value", _S)
    ),
    "migrated_scores": _schema(
        ("score_id", _L), ("activity_id", _L), ("history_db_id", _S), ("score_name", _S),
        ("score_value", _D), ("migrated_at", _TS),
    ),
    "activity_changes": _schema(
        ("delivery_no", _L), ("arrived_at", _TS), ("change_no", _L), ("changed_at", _TS),
        ("operation", _S), ("activity_id", _L), ("history_db_id", _S), ("enrollment_id", _L),
        ("activity_name", _S), ("status", _S), ("date_created", _TS), ("date_completed", _TS),
    ),
    "product_lists": _schema(
        ("row_no", _I), ("list_name", _S), ("product_code", _S), ("active", _I),
        ("destination_id", _S),
    ),
    "assignment_lookup": _schema(
        ("row_no", _I), ("assignment_name", _S), ("category", _S), ("videos", _S),
        ("perform_quizzes", _S), ("review_quizzes", _S),
    ),
    "date_window": _schema(("row_no", _I), ("window_start", _S), ("window_end", _S)),
}

# Raw extracts, as opposed to the configuration tables kept by report owners.
RAW_TABLES: tuple[str, ...] = (
    "persons", "products", "course_classes", "purchases", "course_access",
    "purchase_transactions", "activities", "scores", "legacy_scores",
)
CONFIG_TABLES: tuple[str, ...] = ("product_lists", "assignment_lookup", "date_window")

# Columns each table promises never to leave NULL; rows breaking that are quarantined.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "persons": ("person_id", "last_name"),
    "products": ("product_id",),
    "course_classes": ("class_id", "class_code"),
    "purchases": ("enrollment_id", "person_id"),
    "course_access": ("access_id", "enrollment_id", "granted_on"),
    "purchase_transactions": ("transaction_id", "code", "created_on"),
    "activities": ("activity_id", "date_created", "history_db_id", "loaded_at"),
    "scores": ("activity_id", "history_db_id", "score_id", "score_name"),
    "legacy_scores": ("activity_id", "history_db_id", "score_name"),
    "product_lists": ("row_no", "list_name"),
    "assignment_lookup": ("row_no",),
    "date_window": ("row_no",),
}
