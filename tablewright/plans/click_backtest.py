"""Backtest of the ad-click model: each month predicted from the visits before it.

Visits are deduplicated and kept once; every month's model reads the kept rows of the
months before it, not the delivered table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import hour_of
from tablewright.operators.evaluate import accuracy
from tablewright.operators.features import all_present
from tablewright.plans.visits import MODEL_FEATURES, click_pipeline, model_visits, visits
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input

RESULT = "month date, train_visits long, test_visits long, clicks long, predicted_clicks long, accuracy double"


def monthly_visits(raw: DataFrame) -> DataFrame:
    """Distinct visits with every model feature, their label and the first day of their month."""
    rows = model_visits(raw).withColumn("hour", hour_of("visit_ts")).filter(all_present(MODEL_FEATURES)).drop("hour")
    return materialise(rows.withColumns({"label": F.col("clicked_on_ad").cast("double"),
                                         "month": F.trunc("visit_ts", "month")}))


def predict_month(rows: DataFrame, month: dt.date, train_visits: int) -> tuple[object, DataFrame]:
    """The model of all visits before ``month`` and how well it predicts those in it."""
    model = click_pipeline().fit(rows.filter(F.col("month") < F.lit(month)))
    tested = model.transform(rows.filter(F.col("month") == F.lit(month))).agg(
        F.lit(month).alias("month"), F.lit(train_visits).cast("long").alias("train_visits"),
        F.count("*").alias("test_visits"), F.count_if(F.col("label") == 1).alias("clicks"),
        F.count_if(F.col("prediction") == 1).alias("predicted_clicks"), accuracy("label", "prediction").alias("accuracy"))
    return model, tested


def backtest_from(rows: DataFrame, keep_model=lambda month, model: None) -> DataFrame:
    """One row per month but the first; ``keep_model`` is given each month's model."""
    months = rows.groupBy("month").count().orderBy("month").collect()
    results, before = [], 0
    for month, count in months:
        if before:
            model, tested = predict_month(rows, month, before)
            keep_model(month, model)
            results.append(tested)
        before += count
    return reduce(DataFrame.union, results) if results else rows.sparkSession.createDataFrame([], RESULT)


def click_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the ad-click model, trained on all earlier visits, predicts each month."""
    return backtest_from(monthly_visits(visits(spark, tables_dir)))


def click_backtest_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None) -> DataFrame:
    """Write each month's model (``model-<month>``) and the monthly results."""
    raw = read_input(spark, input_path, "ad_visits", fmt)
    out = JobOutput(spark, output_dir, "click_backtest", input_path, fmt=fmt)
    if not out.done:
        out.table(backtest_from(monthly_visits(raw), lambda month, model: out.model(model, f"model-{month:%Y-%m}")), "months")
        out.commit()
    return spark.read.parquet(out.path("months"))
