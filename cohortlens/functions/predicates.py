"""Row predicates shared by the cohorts and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_codes(col: Column, codes: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; an empty list matches nothing."""
    if not codes:
        return F.lit(False)
    return col.isin(list(codes))


def passes_email_rule(email: Column, domains: Sequence[str], drop_any: bool = False) -> Column:
    """True for a real person's address.

    A NULL address fails. By default an address fails only when it holds every
    test domain (the long-standing rule of the report); with ``drop_any`` one
    test domain is enough. Matching is case-sensitive substring search.
    """
    hits = [email.contains(d) for d in domains]
    if not hits:
        return email.isNotNull()
    flagged = reduce(lambda a, b: a | b, hits) if drop_any else reduce(lambda a, b: a & b, hits)
    return email.isNotNull() & ~flagged


def is_practice_test(name: Column, pattern: str) -> Column:
    """Numbered practice test by name; NULL names are not."""
    return F.coalesce(name.rlike(pattern), F.lit(False))
