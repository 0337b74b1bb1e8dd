"""Business constants of the progress report, gathered in one frozen object.

Every rule that decides which rows count lives here, so a report owner can
change a status list or a score name without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportConfig:
    # Enrollment statuses removed from the activity-side cohort.
    excluded_statuses: tuple[str, ...] = ("Drop", "Freeze")
    # Billing transaction code that marks a cancelled enrollment.
    cancel_code: str = "476"
    # Test-account e-mail domains; an address holding both is a test account.
    test_email_domains: tuple[str, ...] = ("qa-one.test", "qa-two.test")
    # When true, an address holding either test domain is removed instead.
    drop_any_test_domain: bool = False
    # Activity status of a finished attempt.
    completed_status: str = "completed"
    # Legacy score store id and the scaled-score name used there.
    legacy_store_id: str = "17"
    legacy_score_names: tuple[str, ...] = ("scaledScore",)
    # Platform tag of the current score store and its scaled-score names.
    current_platform: str = "current"
    current_score_names: tuple[str, ...] = ("scaledScore", "3-section-scaled_scaled-score")
    # Milestone exams by exact activity name, in report order.
    milestones: tuple[tuple[str, str], ...] = (
        ("diagnostics", "exam24pt153"),
        ("midpoint_1", "exam24pt154"),
        ("midpoint_2", "exam24pt152"),
        ("final", "exam24pt155"),
    )
    # Measures reported for milestone, first and best attempts, in order.
    score_measures: tuple[str, ...] = (
        "activity_name",
        "date_created",
        "total_items",
        "total_scored_items",
        "total_scored_items_answered",
        "total_scored_items_answered_correct",
        "score_value",
    )
    # Numbered practice test: 'exam', then three or more digits ending the name.
    practice_test_pattern: str = "(?i)exam.*[0-9]{3}$"
    # Checklist columns of the lookup table, in report order.
    checklists: tuple[str, ...] = ("videos", "perform_quizzes", "review_quizzes")
    # A blank window end means this many years after the start.
    default_window_years: int = 5
    # Free-form date formats accepted in the window table.
    window_date_formats: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")
    # Run stamps are the run time shifted by this many hours, without daylight saving.
    run_stamp_shift_hours: int = 5
    run_stamp_format: str = "%Y%m%d_%H%M"
    # Headers of exported reports; other columns keep their names. {name} stands for that checklist's number of items.
    export_headers: tuple[tuple[str, str], ...] = (
        ("first_name", "First Name"),
        ("last_name", "Last Name"),
        ("email", "Email"),
        ("product_codes", "Product code"),
        ("class_codes", "Class code"),
        ("class_start_date", "Class start date"),
        ("enrollment_count", "# Enrollments"),
        ("product_count", "# Products"),
        ("videos_done", "# of Videos out of {videos}"),
        ("perform_quizzes_done", "# of Perform Quiz out of {perform_quizzes}"),
        ("review_quizzes_done", "# of Review Quiz out of {review_quizzes}"),
    )
    # Use the latest instead of the earliest companion completion as class date.
    companion_date_latest: bool = False
    # Largest configuration table the planner accepts before refusing to inline it.
    max_config_rows: int = 100_000

    @property
    def milestone_labels(self) -> tuple[str, ...]:
        return tuple(label for label, _ in self.milestones)


DEFAULT_CONFIG = ReportConfig()
