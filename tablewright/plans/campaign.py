"""Whom a term-deposit campaign should call first, and what that would win.

A classifier scores held-out contacts by what is known before the call (so not by its
duration).  Sorted by score and cut into bands of equal size, they show how many
subscriptions come with the first calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright import models
from tablewright.operators.dedupe import distinct_rows
from tablewright.operators.features import keyed_split
from tablewright.operators.ordering import equal_bands
from tablewright.plans.bank import CATEGORICAL, SPLIT_SEED, contacts
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input

NUMERIC = ["age", "balance", "day", "campaign", "pdays", "previous"]


def call_pipeline():
    """Unfitted pipeline: text attributes as 0/1 columns, numbers on one scale, a classifier.

    Missing and unseen texts are a category of their own; a missing number is the median.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    index, onehot, filled = ([f"{c}_{kind}" for c in columns] for kind, columns in
                             (("index", CATEGORICAL), ("onehot", CATEGORICAL), ("filled", NUMERIC)))
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=onehot, dropLast=False),
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=[*onehot, *filled], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        models.logistic_regression(reg=0.01)])


def call_rows(raw: DataFrame) -> DataFrame:
    """Distinct contacts with the attributes known before a call, label and split."""
    rows = distinct_rows(raw, ["contact_id", *[F.col(f"`{c}`") for c in CATEGORICAL],
                               *[F.col(c).cast("double").alias(c) for c in NUMERIC],
                               (F.col("y") == "yes").cast("double").alias("label")])
    return materialise(keyed_split(rows, "contact_id", (0.7, 0.3), SPLIT_SEED))


def scored_contacts(model, rows: DataFrame, bands: int = 10) -> DataFrame:
    """The test contacts with their ``score`` (chance to subscribe) and ``band`` (1 is best)."""
    from pyspark.ml.functions import vector_to_array
    test = model.transform(rows.filter("split = 'test'")).select(
        "contact_id", F.col("label").cast("int").alias("subscribed"), vector_to_array("probability")[1].alias("score"))
    return equal_bands(test, [F.desc("score"), F.asc("contact_id")], bands)


def lift_report_from(scored: DataFrame) -> DataFrame:
    """Contacts, subscriptions, rate and lift over the mean rate of each band."""
    found = scored.groupBy("band").agg(F.count("*").alias("contacts"), F.sum("subscribed").alias("subscribed"))
    everyone = Window.partitionBy()  # over one row per band
    rate = F.col("subscribed") / F.col("contacts")
    overall = F.sum("subscribed").over(everyone) / F.sum("contacts").over(everyone)
    return found.select("band", "contacts", "subscribed", rate.alias("rate"), F.try_divide(rate, overall).alias("lift"))


def campaign_lift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What calling the contacts with the best predicted chance first would win."""
    rows = call_rows(contacts(spark, tables_dir))
    return lift_report_from(scored_contacts(call_pipeline().fit(rows.filter("split = 'train'")), rows))


def campaign_lift_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None) -> DataFrame:
    """Write the model, each test contact with its score and band, and the lift report."""
    raw = read_input(spark, input_path, "bank_contacts", fmt)
    out = JobOutput(spark, output_dir, "campaign_lift", input_path, fmt=fmt)
    if not out.done:
        rows = call_rows(raw)
        model = call_pipeline().fit(rows.filter("split = 'train'"))
        out.model(model, "model")
        out.table(lift_report_from(out.table(scored_contacts(model, rows), "scored_contacts")), "lift")
        out.commit()
    return spark.read.parquet(out.path("lift"))
