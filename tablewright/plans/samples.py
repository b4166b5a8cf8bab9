"""Labelled sample lines: parsing, and held-out evaluation of classifiers on them.

Lines of dataset "binary" have 692 features and labels 0/1; lines of dataset
"multiclass" have 4 features and labels 0, 1, 2.  Malformed lines are
quarantined, repeated ``line_id`` counts once.  Train/test assignment is a hash
of ``line_id``, so it is reproducible and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import models
from tablewright.operators.dedupe import distinct_rows
from tablewright.operators.evaluate import accuracy, linear_coefficients, tree_nodes, tree_rules
from tablewright.operators.features import (
    keyed_split, label_decoder, string_indexer, to_array, to_vector, vector_indexer)
from tablewright.sources.sparse_lines import (
    DEFAULT_WIDTHS, parse_sparse_lines, read_sparse_files, sparse_examples)
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input, read_table

SPLIT_SEED = 1234


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered sample-line table of a tables folder."""
    return read_table(spark, tables_dir, "sample_lines")


def parse_from(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed examples, quarantined lines) of distinct lines."""
    return parse_sparse_lines(distinct_rows(raw, ["line_id", "dataset", "line"]))


def sample_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as (label, dense feature array, number of entries)."""
    parsed, _ = parse_from(sample_lines(spark, tables_dir))
    return parsed


def sample_lines_parse_job(spark: SparkSession, input_path: str, output_dir: str,
                           fmt: str | None = None) -> DataFrame:
    """Write the quarantine (line_id, reason) and the parsed examples."""
    raw = read_input(spark, input_path, "sample_lines", fmt)
    out = JobOutput(spark, output_dir, "sample_lines_parse", input_path, fmt=fmt)
    parsed, bad = parse_from(raw)
    out.table(bad, "quarantine")
    examples_table = out.table(parsed, "examples")
    out.commit()
    return examples_table


def sparse_files_job(spark: SparkSession, files: Mapping[str, str], output_dir: str) -> DataFrame:
    """Load raw sparse text files, one location per dataset; write the malformed lines to
    a quarantine and return the written examples (see ``sparse_examples``)."""
    out = JobOutput(spark, output_dir, "sparse_files", *files.values(), datasets=list(files))
    if not out.done:
        examples_found, bad = sparse_examples(read_sparse_files(spark, files))
        out.table(bad, "quarantine")
        out.table(examples_found, "examples")
        out.commit()
    return spark.read.parquet(out.path("examples"))


def as_vectors(parsed: DataFrame) -> DataFrame:
    """Replace the dense feature array by an ML vector stored sparse when mostly zero.

    ``VectorAssembler`` compresses its output, so the 692-wide lines, mostly
    zeros, are cached and trained on as sparse vectors.
    """
    from pyspark.ml.feature import VectorAssembler
    dense = parsed.withColumn("_dense", to_vector("features")).drop("features")
    return VectorAssembler(inputCols=["_dense"], outputCol="vec").transform(dense).drop("_dense")


def examples(raw: DataFrame, dataset: str, weights, seed: int = SPLIT_SEED) -> DataFrame:
    """Parsed lines of one dataset as ML vectors, with a keyed train/test split."""
    parsed, _ = parse_from(raw)
    rows = as_vectors(parsed.filter(F.col("dataset") == dataset))
    return keyed_split(rows, "line_id", weights, seed)


HOLDOUTS = {
    # name: (dataset, weights)
    "tree": ("binary", (0.7, 0.3)),
    "forest": ("binary", (0.7, 0.3)),
    "perceptron": ("multiclass", (0.6, 0.4)),
    "one_vs_rest": ("multiclass", (0.8, 0.2)),
}


def _fit(kind: str, rows: DataFrame):
    """Fit one classifier on the train rows of ``rows``; returns (decoder, model)."""
    from pyspark.ml import Pipeline, PipelineModel
    train = rows.filter(F.col("split") == "train")
    if kind == "tree":
        # the label vocabulary comes from all rows, so a label that occurs only in
        # the test rows still decodes; feature coding and the tree see train rows
        labels = string_indexer("label", "label_idx").fit(rows)
        fitted = Pipeline(stages=[
            vector_indexer("vec", "indexed", max_categories=4),
            models.decision_tree(features="indexed", label="label_idx", max_depth=5,
                                 max_bins=32)]).fit(labels.transform(train))
        model = PipelineModel(stages=[labels, *fitted.stages])
        return label_decoder("prediction", "predicted_label", labels.labels), model
    if kind == "forest":
        return None, models.random_forest(features="vec", label="label", trees=10, max_depth=4,
                                          max_bins=32).fit(train)
    if kind == "perceptron":
        return None, models.multilayer_perceptron([4, 5, 4, 3], features="vec", label="label",
                                                  block_size=128, max_iter=100,
                                                  seed=1234).fit(train)
    if kind == "one_vs_rest":
        return None, models.one_vs_rest(features="vec", label="label", max_iter=10,
                                        tol=1e-6).fit(train)
    raise ValueError(kind)


def holdout_predictions(raw: DataFrame, kind: str):
    """Fit one classifier on its train rows; return (test predictions, rows, model)."""
    dataset, weights = HOLDOUTS[kind]
    rows = examples(raw, dataset, weights).persist(StorageLevel.MEMORY_AND_DISK)
    decoder, model = _fit(kind, rows)
    scored = model.transform(rows.filter(F.col("split") == "test"))
    if decoder is not None:
        scored = decoder.transform(scored).withColumn(
            "prediction", F.col("predicted_label").cast("double"))
    return (scored.select("line_id", "label", to_array("vec").alias("features"), "prediction"),
            rows, model)


def holdout_summary(raw: DataFrame, kind: str) -> DataFrame:
    """train_rows, test_rows, accuracy and test_error of one classifier."""
    spark = raw.sparkSession
    scored, rows, _ = holdout_predictions(raw, kind)
    counts = rows.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    acc = scored.agg(accuracy("label", "prediction").alias("a")).first()["a"]
    rows.unpersist()
    return spark.createDataFrame(
        [(n.get("train", 0), n.get("test", 0), acc, None if acc is None else 1.0 - acc)],
        "train_rows bigint, test_rows bigint, accuracy double, test_error double")


def sample_tree_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree on binary lines, 70/30."""
    return holdout_summary(sample_lines(spark, tables_dir), "tree")


def sample_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (10 trees, depth 4) on binary lines, 70/30."""
    return holdout_summary(sample_lines(spark, tables_dir), "forest")


def sample_perceptron_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4-5-4-3 perceptron on multiclass lines, 60/40."""
    return holdout_summary(sample_lines(spark, tables_dir), "perceptron")


def sample_one_vs_rest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest logistic regression on multiclass lines, 80/20."""
    return holdout_summary(sample_lines(spark, tables_dir), "one_vs_rest")


def holdout_job(spark: SparkSession, input_path: str, output_dir: str, kind: str,
                fmt: str | None = None) -> DataFrame:
    """Fit one classifier and write its test predictions, summary and (for trees) its
    learned rules.  With ``fmt="sparse"`` the input is a raw sparse text file."""
    out = JobOutput(spark, output_dir, "holdout", input_path, kind=kind, fmt=fmt)
    if out.done:
        return spark.read.parquet(out.path("summary"))
    if fmt == "sparse":
        raw = read_sparse_files(spark, {HOLDOUTS[kind][0]: input_path})
    else:
        raw = read_input(spark, input_path, "sample_lines", fmt)
    scored, rows, model = holdout_predictions(raw, kind)
    try:
        written = out.table(scored, "predictions")
        n_train = rows.filter(F.col("split") == "train").count()
        summary = written.agg(F.lit(n_train).cast("long").alias("train_rows"),
                              F.count(F.lit(1)).alias("test_rows"),
                              accuracy("label", "prediction").alias("accuracy"))
        summary = out.table(summary.withColumn("test_error", F.lit(1.0) - F.col("accuracy")),
                            "summary")
        if kind == "tree":
            out.table(tree_rules(spark, model.stages[-1]), "tree_rules")
        if kind == "forest":
            out.table(tree_rules(spark, model), "tree_rules")
        out.commit()
    finally:
        rows.unpersist()
    return summary


def sample_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned split rules of the binary sample-line tree, one line per node."""
    _, rows, model = holdout_predictions(sample_lines(spark, tables_dir), "tree")
    rules = tree_rules(spark, model.stages[-1])
    rows.unpersist()
    return rules


def sample_forest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the binary sample-line forest's trees, as a table of rules."""
    _, rows, model = holdout_predictions(sample_lines(spark, tables_dir), "forest")
    rows.unpersist()
    return tree_nodes(spark, model)


def sample_svc_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM on all binary lines: intercept and one weight per feature."""
    parsed, _ = parse_from(sample_lines(spark, tables_dir))
    # kept, as the fit goes over its rows many times
    rows = materialise(as_vectors(parsed.filter(F.col("dataset") == "binary")).select("vec", "label"))
    model = models.linear_svc(features="vec", label="label", max_iter=10, reg=0.1).fit(rows)
    width = DEFAULT_WIDTHS["binary"]
    coef = linear_coefficients(spark, model, [f"f{i}" for i in range(1, width + 1)])
    return coef


# ------------------------------------------------------------------ reference SQL

SAMPLE_LINES_PARSE_SQL = r"""
WITH l AS (
  SELECT DISTINCT line_id, dataset, line,
         CASE dataset WHEN 'multiclass' THEN 4 WHEN 'binary' THEN 692 END AS width,
         list_filter(string_split_regex(trim(line), ' +'), lambda t: t <> '') AS tokens
  FROM sample_lines
),
p AS (
  SELECT *, tokens[1] AS label_text, tokens[2:] AS pairs,
         list_transform(tokens[2:], lambda q: TRY_CAST(split_part(q, ':', 1) AS INTEGER)) AS idx,
         list_transform(tokens[2:], lambda q: TRY_CAST(split_part(q, ':', 2) AS DOUBLE)) AS val
  FROM l
),
ok AS (
  SELECT * FROM p
  WHERE width IS NOT NULL AND len(tokens) > 0
    AND regexp_full_match(label_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND len(list_filter(pairs, lambda q: NOT regexp_full_match(
          q, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
    AND len(list_filter(idx, lambda i: i IS NULL OR i < 1 OR i > width)) = 0
    AND len(list_filter(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])) = 0
)
SELECT line_id, dataset, CAST(label_text AS DOUBLE) AS label,
       list_transform(range(1, width + 1),
                      lambda i: coalesce(val[list_position(idx, i)], 0.0)) AS features,
       CAST(len(idx) AS INTEGER) AS nnz
FROM ok
"""
