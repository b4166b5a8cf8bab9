"""Value recoding and casts that never fail on a malformed value."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(col: str | Column, mapping: Mapping[Any, Any], otherwise: Column | None = None) -> Column:
    """Replace listed values; others pass through (or take ``otherwise``).

    All branches share one type, so ANSI mode never tries to cast a value of one
    branch into the type of another.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for source, target in mapping.items():
        cond = c == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    fallback = c if otherwise is None else otherwise
    return fallback if expr is None else expr.otherwise(fallback)


def cast_column(col: str | Column, data_type: str) -> Column:
    """Cast that yields NULL for malformed input instead of failing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(data_type)
