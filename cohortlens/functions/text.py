"""Text helpers: decimal parsing, column naming and export rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_space(col: Column) -> Column:
    """Text without the white space around it, tabs, line breaks and Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")


def parse_decimal(col: Column) -> Column:
    """Decimal text as a double, white space ignored; blank or other text gives NULL."""
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def snake_case(name: str) -> str:
    """A configuration label as a column name: 'Practice Test' becomes 'practice_test'.

    Letters and digits of every script stay; a label without any becomes 'label'.
    """
    return re.sub(r"[\W_]+", "_", name.lower()).strip("_") or "label"


def unused_name(name: str, used: set[str]) -> str:
    """``name``, or if it is used already, with the first free number from 2 after it."""
    number, out = 2, name
    while out in used:
        number, out = number + 1, f"{name}_{number}"
    return out


def blank_to_null(col: Column) -> Column:
    """NULL for empty or white-space-only text."""
    return F.when(col.rlike(r"\S"), col)


def render_text(col: Column, data_type: T.DataType, list_sep: str = ", ") -> Column:
    """A cell as export text: NULL is empty text and a list is its elements joined."""
    if isinstance(data_type, T.ArrayType):
        as_text = F.array_join(F.transform(col, lambda x: x.cast("string")), list_sep)
    else:
        as_text = col.cast("string")
    return F.coalesce(as_text, F.lit(""))
