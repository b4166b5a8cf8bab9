"""Feature preparation: vectors, label and category indexing, reproducible splits.

Models train on ``pyspark.ml`` vectors; at the API edge features travel as
``array<double>`` so results stay plain, comparable columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import keyed_unit


def feature_array(cols: Sequence[str | Column]) -> Column:
    """Numeric columns packed into one ``array<double>`` in the given order."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols])


def all_present(cols: Sequence[str | Column]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return cond


def to_vector(col: str | Column) -> Column:
    """``array<double>`` to an ML dense vector."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def to_array(col: str | Column) -> Column:
    """ML vector (dense or sparse) to ``array<double>``."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into an ML vector (rows with NULLs must be removed first)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                seed: int = 1234, names: Sequence[str] = ("train", "test"),
                unit_name: str = "u", split_name: str = "split") -> DataFrame:
    """Assign each row to a split by a hash of its key.

    ``u`` depends only on ``seed`` and the key's value, so the assignment does not
    change with row order, partitioning, repeated rows or reruns.  Rows go to the
    first split whose cumulative weight exceeds ``u``.
    """
    total = float(sum(weights))
    u = keyed_unit(key, seed)
    out = df.withColumn(unit_name, u)
    cuts = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    expr = None
    for cut, name in zip(cuts, names[:-1]):
        cond = F.col(unit_name) < F.lit(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return out.withColumn(split_name, last if expr is None else expr.otherwise(last))


def label_index(df: DataFrame, label: str, id_col: str | None = None,
                index_name: str = "label", count_name: str = "samples") -> DataFrame:
    """Vocabulary of a label: one row per value with its count and index.

    Index 0 is the most frequent value, ties ordered alphabetically (the order
    ``StringIndexer(stringOrderType="frequencyDesc")`` uses).  Counts are distinct
    ``id_col`` values when given, else rows.  The vocabulary is one row per class,
    so ranking it in one window is bounded by the number of classes.
    """
    counted = df.groupBy(label).agg(
        (F.count_distinct(id_col) if id_col else F.count(F.lit(1))).alias(count_name))
    order = Window.orderBy(F.col(count_name).desc(), F.col(label).asc())
    return counted.withColumn(index_name, (F.row_number().over(order) - 1).cast("double"))


def string_indexer(input_col: str, output_col: str, handle_invalid: str = "error"):
    """Label indexer: most frequent value first, ties alphabetical."""
    from pyspark.ml.feature import StringIndexer
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def vector_indexer(input_col: str, output_col: str, max_categories: int = 4,
                   handle_invalid: str = "keep"):
    """Category coder: dimensions with at most ``max_categories`` values become codes."""
    from pyspark.ml.feature import VectorIndexer
    return VectorIndexer(inputCol=input_col, outputCol=output_col,
                         maxCategories=max_categories, handleInvalid=handle_invalid)


def label_decoder(input_col: str, output_col: str, labels: Sequence[str]):
    """Maps a predicted index back to its label text."""
    from pyspark.ml.feature import IndexToString
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels))
