"""Sparse labelled text lines: ``label index:value index:value ...``.

Indices are 1-based and strictly ascending; omitted indices mean 0.  Parsing is
done with built-in array functions, so it runs in the JVM with code generation:

* tokens are maximal runs of non-space characters;
* a line is valid when the label is a number, every other token is
  ``index:value`` with an integer index in ``1..width`` and a numeric value, and
  the indices strictly ascend;
* the dense array is assembled in O(width + nnz) per line by emitting, for each
  entry, the zeros of the gap before it followed by its value, then the trailing
  zeros.

Invalid lines are kept apart with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import materialise

# Feature width of each dataset kind.
DEFAULT_WIDTHS = {"multiclass": 4, "binary": 692}

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PAIR = r"^[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _width(dataset: Column, widths: Mapping[str, int] | None) -> Column:
    if widths is None:
        return F.lit(2 ** 31 - 1)
    expr = None
    for name, w in widths.items():
        cond = dataset == F.lit(name)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr


def parse_tokens(df: DataFrame, line: str = "line", dataset: str = "dataset",
                 widths: Mapping[str, int] | None = DEFAULT_WIDTHS) -> DataFrame:
    """Add ``_label``, ``_idx``, ``_val``, ``_prev``, ``_width`` and ``reason``
    (NULL for a valid line).  Without ``widths``, indices may be of any size.

    Lambdas only ever see their own elements (``zip_with`` against the array
    shifted by one), never an outer array column: Catalyst may inline a derived
    array into a lambda body, which would rebuild it once per element.
    """
    tokens = F.filter(F.split(F.trim(F.col(line)), " +"), lambda t: t != F.lit(""))
    out = df.withColumns({"_tokens": tokens, "_width": _width(F.col(dataset), widths)})
    pairs = F.slice(F.col("_tokens"), 2, F.greatest(F.size("_tokens") - 1, F.lit(0)))
    out = out.withColumns({
        "_label_text": F.get(F.col("_tokens"), 0),
        "_pairs": pairs,
    })
    out = out.withColumns({
        "_idx": F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int")),
        "_val": F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")),
    })
    # previous index of each entry (0 before the first one)
    out = out.withColumn("_prev", F.slice(F.concat(F.array(F.lit(0)), F.col("_idx")), 1,
                                          F.size("_idx")))
    ascending = F.forall(F.zip_with("_idx", "_prev", lambda a, b: a > b), lambda ok: ok)
    reason = (
        F.when(F.col("_width").isNull(), F.lit("unknown dataset"))
         .when(F.size("_tokens") == 0, F.lit("empty line"))
         .when(~F.col("_label_text").rlike(_NUMBER), F.lit("label is not a number"))
         .when(~F.forall("_pairs", lambda p: p.rlike(_PAIR)), F.lit("malformed index:value"))
         .when(~F.forall("_idx", lambda i: i.isNotNull() & (i >= 1)), F.lit("index out of range"))
         .when(F.coalesce(F.array_max("_idx"), F.lit(0)) > F.col("_width"),
               F.lit("index out of range"))
         .when(~ascending, F.lit("indices not strictly ascending")))
    return out.withColumns({"_label": F.col("_label_text").try_cast("double"),
                            "reason": reason})


def dense_features(idx: Column, val: Column, prev: Column, width: Column) -> Column:
    """Dense ``array<double>`` of ``width`` from strictly ascending 1-based indices.

    Each entry contributes the zeros of the gap before it and its value; the
    trailing zeros follow.  O(width + entries) per line.
    """
    pieces = F.zip_with(F.zip_with(idx, prev, lambda a, b: a - b - 1), val,
                        lambda gap, v: F.concat(F.array_repeat(F.lit(0.0), gap), F.array(v)))
    last = F.coalesce(F.array_max(idx), F.lit(0))
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), width - last))


def parse_sparse_lines(df: DataFrame, id_col: str = "line_id", line: str = "line",
                       dataset: str = "dataset",
                       widths: Mapping[str, int] = DEFAULT_WIDTHS) -> tuple[DataFrame, DataFrame]:
    """(parsed examples, quarantined lines).

    Parsed rows: ``id_col, dataset, label, features, nnz``.  Quarantined rows:
    ``id_col, dataset, line, reason``.
    """
    tagged = parse_tokens(df, line, dataset, widths)
    valid = tagged.filter(F.col("reason").isNull()).select(
        id_col, dataset, F.col("_label").alias("label"),
        dense_features(F.col("_idx"), F.col("_val"), F.col("_prev"), F.col("_width"))
        .alias("features"),
        F.size("_idx").cast("int").alias("nnz"))
    bad = tagged.filter(F.col("reason").isNotNull()).select(id_col, dataset, line, "reason")
    return valid, bad


def read_sparse_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Raw text files as a table of lines: ``line_id``, ``dataset`` and ``line``.

    ``files`` names the file or folder of each dataset.  The files carry no ids, so every
    line gets one, which a checkpoint fixes; equal lines stay separate examples.
    """
    lines = reduce(DataFrame.unionByName, [
        spark.read.text(path).select(F.lit(name).alias("dataset"), F.col("value").alias("line"))
        for name, path in files.items()])
    return materialise(lines.select(F.monotonically_increasing_id().alias("line_id"), "dataset", "line"))


def sparse_examples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid examples in sparse form, quarantined lines) of a table of lines.

    An example has ``dataset, label, width, feature_indices, feature_values``: its nonzero
    features by ascending 1-based index, and the largest index on any valid line of the
    dataset.  Quarantined rows: ``line_id, dataset, line, reason``.
    """
    tagged = parse_tokens(lines, widths=None)
    valid = tagged.filter(F.col("reason").isNull())
    nonzero = F.filter(F.arrays_zip("_idx", "_val"), lambda e: e["_val"] != 0)
    examples = valid.select("dataset", F.col("_label").alias("label"), nonzero.alias("_features"),
                            F.coalesce(F.array_max("_idx"), F.lit(0)).alias("_last"))
    # one row per dataset
    widths = examples.groupBy("dataset").agg(F.max("_last").alias("width"))
    return (examples.join(F.broadcast(widths), "dataset").select(
        "dataset", "label", "width", F.col("_features")["_idx"].alias("feature_indices"),
        F.col("_features")["_val"].alias("feature_values")),
        tagged.filter(F.col("reason").isNotNull()).select("line_id", "dataset", "line", "reason"))
