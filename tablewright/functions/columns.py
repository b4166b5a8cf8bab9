"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- calendar parts

def year_of(ts: str | Column) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(_c(ts))


def month_of(ts: str | Column) -> Column:
    """Calendar month, 1-12."""
    return F.month(_c(ts))


def hour_of(ts: str | Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_c(ts))


# ---------------------------------------------------------------- arithmetic

def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double division that yields NULL (never an error or infinity) on a zero divisor."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when fewer than two pairs remain or either side is constant, instead of
    NaN or a division error.
    """
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xm, ym = F.when(both, xc), F.when(both, yc)
    # merging partial variances can leave a constant column slightly above zero
    varies = (F.min(xm) < F.max(xm)) & (F.min(ym) < F.max(ym))
    return F.when(varies, F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym)))


# ---------------------------------------------------------------- text

def trimmed(col: str | Column) -> Column:
    """Text with surrounding spaces removed."""
    return F.trim(_c(col))


def norm_upper(col: str | Column) -> Column:
    """Trimmed and upper-cased: how company tickers are compared."""
    return F.upper(F.trim(_c(col)))


def norm_lower(col: str | Column) -> Column:
    """Trimmed and lower-cased: how country names are compared and shown."""
    return F.lower(F.trim(_c(col)))


def format_text(template: str, *cols: str | Column) -> Column:
    """``%s`` interpolation of columns into a template, in order."""
    return F.format_string(template, *[_c(c) for c in cols])


def slice_text(col: str | Column, start: int, end: int) -> Column:
    """Characters ``start`` to ``end - 1`` (0-based, end excluded)."""
    length = max(end - start, 0)
    return F.substring(_c(col), start + 1, length)


def words(col: str | Column, lower: bool = True) -> Column:
    """Maximal runs of non-space characters, in order; NULL text gives NULL."""
    text = F.lower(_c(col)) if lower else _c(col)
    return F.filter(F.split(text, " +"), lambda w: w != F.lit(""))


# ---------------------------------------------------------------- structs

def struct_field(col: str | Column, field: str) -> Column:
    """One field of a struct column."""
    return _c(col).getField(field)


# ---------------------------------------------------------------- arrays

def array_extend(*arrays: str | Column) -> Column:
    """Concatenate arrays in order; a NULL array contributes nothing."""
    return F.concat(*[F.coalesce(_c(a), F.array()) for a in arrays])


def array_pick(col: str | Column, index: int | Column) -> Column:
    """Element at a 0-based position; NULL when out of range."""
    idx = F.lit(index) if isinstance(index, int) else index
    return F.get(_c(col), idx)


def array_range(start: int | Column, end: int | Column, step: int | Column) -> Column:
    """Integers from ``start`` up to but excluding ``end`` in positive ``step`` s.

    An empty range gives an empty array rather than an error.
    """
    s = F.lit(start) if isinstance(start, int) else start
    e = F.lit(end) if isinstance(end, int) else end
    st = F.lit(step) if isinstance(step, int) else step
    return F.when(e > s, F.sequence(s, e - 1, st)).otherwise(F.array().cast("array<int>"))


# ---------------------------------------------------------------- maps

def map_key_list(map_col: str | Column) -> Column:
    """Keys of a map, sorted ascending."""
    return F.sort_array(F.map_keys(_c(map_col)))


def map_upsert(map_col: str | Column, key: str | Column, value: Column) -> Column:
    """Insert or overwrite one entry without creating a duplicate key."""
    k = F.lit(key) if isinstance(key, str) else key
    kept = F.map_filter(_c(map_col), lambda mk, mv: mk != k)
    return F.map_concat(kept, F.create_map(k, value))


# ---------------------------------------------------------------- hashing

def keyed_unit(key: str | Column, seed: int) -> Column:
    """A reproducible number in [0, 1) derived from a key and a seed.

    ``u = int(first 8 hex digits of md5("<seed>:<key>"), 16) / 2**32``.  It depends
    only on the key's value, never on row order or partitioning, so a split made
    with it is stable across reruns and cluster layouts.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
