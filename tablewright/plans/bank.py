"""Term-deposit campaign contacts: splits, recoding, tests and classifiers.

A contact may be delivered more than once (same ``contact_id``, same values);
every job counts it once.  The target ``y`` is exactly "yes" or "no".
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import models
from tablewright.operators.dedupe import distinct_rows
from tablewright.operators.evaluate import accuracy, linear_coefficients, tree_rules
from tablewright.operators.features import (
    all_present, assemble, keyed_split, vector_indexer)
from tablewright.operators.stats import chi_square
from tablewright.operators.transform import cast_column, recode
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input, read_table

CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month",
               "poutcome"]
MODEL_FEATURES = ["balance", "day", "duration", "pdays", "previous"]
SPLIT_SEED = 1234


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered contact table of a tables folder."""
    return read_table(spark, tables_dir, "bank_contacts")


def keyed_split_contacts(spark: SparkSession, tables_dir: str, weights=(0.7, 0.3),
                         seed: int = SPLIT_SEED) -> DataFrame:
    """Reproducible train/test assignment per distinct contact."""
    ids = contacts(spark, tables_dir).select("contact_id").distinct()
    return keyed_split(ids, "contact_id", weights, seed).select("contact_id", "u", "split")


def label_recode(y):
    """The two-step recode of the target: yes -> 1, no -> 2, then 1 -> 0, 2 -> 1.

    Values outside the mapping become NULL rather than failing a cast.
    """
    first = recode(y, {"yes": "1", "no": "2"})
    return recode(cast_column(first, "int"), {1: 0, 2: 1}, otherwise=F.lit(None).cast("int"))


def bank_label_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer training label for every distinct contact."""
    c = distinct_rows(contacts(spark, tables_dir), ["contact_id", "y"])
    return c.select("contact_id", "y", label_recode(F.col("y")).cast("int").alias("label"))


def bank_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of each categorical attribute against subscription."""
    c = distinct_rows(contacts(spark, tables_dir),
                      ["contact_id", "y", *[F.col(f"`{f}`") for f in CATEGORICAL]])
    return chi_square(c, CATEGORICAL, "y")


def bank_conversion_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate and mean call duration per contact month and job."""
    c = distinct_rows(contacts(spark, tables_dir), ["contact_id", "month", "job", "y", "duration"])
    return (c.groupBy("month", "job")
             .agg(F.count(F.lit(1)).alias("contacts"),
                  F.count_if(F.col("y") == "yes").alias("subscribed"),
                  F.avg("duration").alias("mean_duration"))
             .select("month", "job", "contacts", "subscribed",
                     (F.col("subscribed") / F.col("contacts")).alias("rate"), "mean_duration"))


def bank_conversion_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate per outcome of the previous campaign and contact type."""
    c = distinct_rows(contacts(spark, tables_dir), ["contact_id", "poutcome", "contact", "y"])
    return (c.groupBy("poutcome", "contact")
             .agg(F.count(F.lit(1)).alias("contacts"),
                  F.count_if(F.col("y") == "yes").alias("subscribed"))
             .withColumn("rate", F.col("subscribed") / F.col("contacts")))


# ------------------------------------------------------------------ classifiers

def model_rows(raw: DataFrame) -> DataFrame:
    """Distinct contacts with every model feature, label and split."""
    c = distinct_rows(raw, ["contact_id", *MODEL_FEATURES, "y"]).filter(all_present(MODEL_FEATURES))
    c = c.select("contact_id", *MODEL_FEATURES,
                 label_recode(F.col("y")).cast("double").alias("label"))
    c = assemble(c, MODEL_FEATURES, "features")
    return keyed_split(c, "contact_id", (0.7, 0.3), SPLIT_SEED)


def _tree_pipeline():
    from pyspark.ml import Pipeline
    return Pipeline(stages=[
        vector_indexer("features", "indexed", max_categories=4),
        models.decision_tree(features="indexed", label="label", max_depth=5, max_bins=32)])


def _perceptron_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler
    # unscaled balances and durations saturate the sigmoid units, so inputs are
    # standardised before the 5-4-5-2 network
    return Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        models.multilayer_perceptron([5, 4, 5, 2], features="scaled", label="label")])


def fit_classifiers(rows: DataFrame, parallelism: int = 3) -> dict:
    """Fit the linear SVM, the decision tree and the perceptron on the train rows.

    The fits are independent, so they are submitted from ``parallelism`` driver
    threads and their Spark jobs share the cluster (as ``CrossValidator`` does).
    """
    from concurrent.futures import ThreadPoolExecutor
    train = rows.filter(F.col("split") == "train")
    estimators = {
        "linear_svc": models.linear_svc(max_iter=10, reg=0.1),
        "decision_tree": _tree_pipeline(),
        "perceptron": _perceptron_pipeline(),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(est.fit, train) for name, est in estimators.items()}
        return {name: f.result() for name, f in futures.items()}


def compare_classifiers_from(rows: DataFrame, fitted: dict) -> DataFrame:
    """Held-out size, accuracy and error of each fitted model, one row per model."""
    test = rows.filter(F.col("split") == "test")
    results = None
    for name, model in fitted.items():
        scored = model.transform(test).agg(
            F.count(F.lit(1)).alias("test_rows"),
            accuracy("label", "prediction").alias("accuracy"))
        scored = scored.select(F.lit(name).alias("model"), "test_rows", "accuracy",
                               (F.lit(1.0) - F.col("accuracy")).alias("error"))
        results = scored if results is None else results.unionByName(scored)
    return results


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and error of the three classifiers on one keyed split."""
    rows = model_rows(contacts(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = fit_classifiers(rows)
    result = compare_classifiers_from(rows, fitted)
    # the comparison is tiny; materialise it so the cached features can be released
    table = spark.createDataFrame(result.collect(), result.schema)
    rows.unpersist()
    return table


def bank_svc_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the contact-outcome linear SVM (train rows)."""
    rows = materialise(model_rows(contacts(spark, tables_dir)))
    model = models.linear_svc(max_iter=10, reg=0.1).fit(rows.filter(F.col("split") == "train"))
    return linear_coefficients(spark, model, MODEL_FEATURES)


def bank_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned split rules of the contact-outcome decision tree, one line per node."""
    rows = materialise(model_rows(contacts(spark, tables_dir)))
    model = _tree_pipeline().fit(rows.filter(F.col("split") == "train"))
    return tree_rules(spark, model.stages[-1])


def compare_classifiers_job(spark: SparkSession, input_path: str, output_dir: str,
                            fmt: str | None = None) -> DataFrame:
    """Read the ';'-separated contact file (or Parquet), fit the three models, and
    write the SVM coefficients, the tree rules and the comparison table."""
    if fmt == "csv" or input_path.rstrip("/").endswith(".csv"):
        from tablewright.sources.delimited import read_delimited
        from tablewright.sources.tables import table_schema
        raw = read_delimited(spark, input_path, sep=";", schema=table_schema("bank_contacts"))
    else:
        raw = read_input(spark, input_path, "bank_contacts", fmt)
    out = JobOutput(spark, output_dir, "compare_classifiers", input_path, fmt=fmt)
    if out.done:
        return spark.read.parquet(out.path("comparison"))
    rows = model_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_classifiers(rows)
        out.table(linear_coefficients(spark, fitted["linear_svc"], MODEL_FEATURES),
                  "svc_coefficients")
        out.table(tree_rules(spark, fitted["decision_tree"].stages[-1]), "tree_rules")
        comparison = out.table(compare_classifiers_from(rows, fitted), "comparison")
        out.commit()
    finally:
        rows.unpersist()
    return comparison


# ------------------------------------------------------------------ reference SQL

CONTACTS_CTE = """
WITH c AS (SELECT DISTINCT * FROM bank_contacts)"""

KEYED_SPLIT_SQL = CONTACTS_CTE + """
SELECT contact_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT contact_id,
         CAST(('0x' || substr(md5('1234:' || CAST(contact_id AS VARCHAR)), 1, 8)) AS BIGINT)
           / 4294967296.0 AS u
  FROM c)
"""

BANK_LABEL_RECODE_SQL = CONTACTS_CTE + """
SELECT contact_id, y, CAST(CASE y WHEN 'yes' THEN 0 WHEN 'no' THEN 1 END AS INTEGER) AS label
FROM c
"""

BANK_CONVERSION_BY_MONTH_SQL = CONTACTS_CTE + """
SELECT month, job, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS subscribed,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS rate, avg(duration) AS mean_duration
FROM c GROUP BY month, job
"""

BANK_CONVERSION_BY_OUTCOME_SQL = CONTACTS_CTE + """
SELECT poutcome, contact, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS subscribed,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS rate
FROM c GROUP BY poutcome, contact
"""
