"""Shared helpers for building column expressions."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnscope.schema import LABEL

DECISION_THRESHOLD = 0.5


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Data-derived names may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, using JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def finite_or_null(column: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = column.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(value) < math.inf, value)


def zero_if_null(column: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the order line has a valid label (0 or 1)."""
    return F.col(label_col).isin(0, 1)


def is_returned() -> Column:
    """Check whether the order line was returned; null if the label is null."""
    return F.col(LABEL) == 1


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds ``DECISION_THRESHOLD``, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")
