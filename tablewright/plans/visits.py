"""Reports and models over ad visits.

A visit may be delivered more than once; copies share ``visit_id`` and every
value, so projecting the needed columns and removing exact repeats is the same
as keeping one row per visit, and plans as a hash aggregate.  Countries are
compared trimmed and case-folded and shown trimmed in lower case; a NULL
country is a group of its own.

The ad-click model is a ``pyspark.ml`` pipeline (hour derivation, vector
assembly, logistic regression) so a saved model scores raw visit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import models
from tablewright.functions.columns import (
    array_pick, array_extend, hour_of, map_key_list, map_upsert, norm_lower, slice_text,
    struct_field, trimmed, words)
from tablewright.operators.dedupe import distinct_by_key, distinct_rows
from tablewright.operators.evaluate import (
    accuracy, confusion_matrix, error_rate, linear_coefficients)
from tablewright.operators.features import all_present, feature_array, keyed_split
from tablewright.operators.stats import pearson_matrix, spearman_matrix
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.tables import read_input, read_table

VISIT_COLUMNS = ["visit_id", "daily_time_spent_on_site", "age", "area_income",
                 "daily_internet_usage", "ad_topic_line", "city", "male", "country",
                 "visit_ts", "logged_at", "clicked_on_ad"]
NUMERIC_FEATURES = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage",
                    "male", "clicked_on_ad"]
MODEL_FEATURES = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage",
                  "hour", "male"]
CLICK_SPLIT_SEED = 12345


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered visit table of a tables folder, as delivered."""
    return read_table(spark, tables_dir, "ad_visits")


def _distinct(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return distinct_rows(visits(spark, tables_dir), ["visit_id", *cols])


# ------------------------------------------------------------------ deduplicated log

def visit_dedupe_from(raw: DataFrame) -> DataFrame:
    """The visit log with every visit once, all columns unchanged."""
    return distinct_by_key(raw, ["visit_id"]).select(*VISIT_COLUMNS)


def visit_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit log with every visit once, all columns unchanged."""
    return visit_dedupe_from(visits(spark, tables_dir))


def visit_dedupe_job(spark: SparkSession, input_path: str, output_dir: str,
                     fmt: str | None = None) -> DataFrame:
    """Write the deduplicated visit table (``<output_dir>/visits``); a rerun on the
    same input returns the table already written."""
    raw = read_input(spark, input_path, "ad_visits", fmt)
    out = JobOutput(spark, output_dir, "visit_dedupe", input_path, fmt=fmt)
    table = out.table(visit_dedupe_from(raw), "visits")
    out.commit()
    return table


# ------------------------------------------------------------------ text and nested values

def topic_slice(spark: SparkSession, tables_dir: str, start: int = 0, end: int = 12) -> DataFrame:
    """Characters ``start`` to ``end - 1`` of each trimmed headline."""
    v = _distinct(spark, tables_dir, "ad_topic_line")
    return v.select("visit_id", slice_text(trimmed("ad_topic_line"), start, end).alias("head"))


def location_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and country packed into one struct, and the country read back."""
    v = _distinct(spark, tables_dir, "city", "country")
    place = F.struct(F.col("city").alias("city"), F.col("country").alias("country"))
    return (v.select("visit_id", place.alias("place"))
             .select("visit_id", "place", struct_field("place", "country").alias("place_country")))


def topic_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline words, headline plus city words, and the second word."""
    v = _distinct(spark, tables_dir, "ad_topic_line", "city")
    out = v.select("visit_id", words("ad_topic_line").alias("topic_words"),
                   words("city").alias("_city_words"))
    out = out.select("visit_id", "topic_words",
                     array_extend("topic_words", "_city_words").alias("words"))
    return out.select("visit_id", "topic_words", "words",
                      array_pick("words", 1).alias("second_word"))


def topic_unique_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct headline words per country, sorted.

    A country with only blank headlines has an empty list.  Copies of a visit add no new words, so no deduplication is needed; distinct
    (country, word) pairs are aggregated map-side before the per-country lists.
    """
    v = visits(spark, tables_dir).select(norm_lower("country").alias("country"),
                                         F.explode_outer(words("ad_topic_line")).alias("word"))
    pairs = v.distinct()
    return (pairs.groupBy("country")
                 .agg(F.sort_array(F.collect_list("word")).alias("words"))
                 .select("country", F.size("words").alias("n_words"), "words"))


def city_count_map(spark: SparkSession, tables_dir: str, total_key: str = "(all)") -> DataFrame:
    """Per country: city -> distinct visits, the sorted city list, and a total entry."""
    v = _distinct(spark, tables_dir, norm_lower("country").alias("country"), "city")
    per_city = v.groupBy("country", "city").agg(F.count(F.lit(1)).alias("n"))
    per_country = per_city.groupBy("country").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("city").isNotNull(), F.struct("city", "n")))).alias("city_visits"),
        F.sum("n").alias("_total"))
    return per_country.select(
        "country", "city_visits", map_key_list("city_visits").alias("cities"),
        map_upsert("city_visits", total_key, F.col("_total")).alias("with_total"))


def record_view(spark: SparkSession, tables_dir: str, order: str = "visit_id") -> DataFrame:
    """One visit (the first in ``order``) as column-name / text-value pairs.

    Only the first row crosses the network: ``orderBy(...).limit(1)`` keeps one
    candidate per partition before the final pick.
    """
    v = visits(spark, tables_dir)
    first = v.orderBy(F.col(order).asc()).limit(1)
    pairs = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"))
        for i, c in enumerate(v.columns) if i > 0])
    return first.select(F.inline(pairs))


# ------------------------------------------------------------------ aggregates

def click_rate_by_country_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, clicks and click-through rate per country and hour of day."""
    v = _distinct(spark, tables_dir, norm_lower("country").alias("country"),
                  hour_of("visit_ts").alias("hour"), "clicked_on_ad")
    return (v.groupBy("country", "hour")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
             .withColumn("click_rate", F.col("clicks") / F.col("visits")))


def approx_distinct_cities(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cities per country (HyperLogLog++, mergeable, map-side)."""
    v = visits(spark, tables_dir)
    return (v.groupBy(norm_lower("country").alias("country"))
             .agg(F.approx_count_distinct("city", rsd).alias("approx_cities")))


def approx_income_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy_: int = 10000) -> DataFrame:
    """Approximate quartiles of area income per country."""
    v = _distinct(spark, tables_dir, norm_lower("country").alias("country"), "area_income")
    q = (v.filter(F.col("area_income").isNotNull())
          .groupBy("country")
          .agg(F.count(F.lit(1)).alias("n"),
               F.percentile_approx("area_income", [0.25, 0.5, 0.75], accuracy_).alias("_q")))
    return q.select("country", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))


# ------------------------------------------------------------------ features and statistics

def _feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _distinct(spark, tables_dir, "daily_time_spent_on_site", "age", "area_income",
                  "daily_internet_usage", hour_of("visit_ts").alias("hour"), "male",
                  "clicked_on_ad")
    return v.filter(all_present(MODEL_FEATURES))


def visit_features_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit features (hour included) as one ordered double array, with the click label."""
    v = _feature_rows(spark, tables_dir)
    return v.select("visit_id", feature_array(MODEL_FEATURES).alias("features"),
                    F.col("clicked_on_ad").cast("double").alias("label"))


def _stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _distinct(spark, tables_dir, *NUMERIC_FEATURES)
    return v.filter(all_present(NUMERIC_FEATURES))


def visit_pearson_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the numeric visit features and the click label."""
    return pearson_matrix(_stat_rows(spark, tables_dir), NUMERIC_FEATURES)


def visit_spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rank correlation of the numeric visit features and the click label."""
    return spearman_matrix(_stat_rows(spark, tables_dir), "visit_id", NUMERIC_FEATURES)


# ------------------------------------------------------------------ who clicks

def click_rate_by_age_band(spark: SparkSession, tables_dir: str, years: int = 10) -> DataFrame:
    """Visits, clicks and click rate per band of ``years`` years of age and sex.

    A band is named by its lowest age; visits without an age form a band of their own.
    """
    v = _distinct(spark, tables_dir, "age", "male", "clicked_on_ad")
    band = (F.floor(F.col("age") / years) * years).cast("int")
    return (v.groupBy(band.alias("age_band"), "male")
             .agg(F.count(F.lit(1)).alias("visits"),
                  F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
             .withColumn("click_rate", F.col("clicks") / F.col("visits")))


# ------------------------------------------------------------------ fixed rule evaluation

def _rule_predictions(spark: SparkSession, tables_dir: str, threshold: float) -> DataFrame:
    v = _distinct(spark, tables_dir, "daily_time_spent_on_site", "clicked_on_ad")
    return v.select(F.col("clicked_on_ad").alias("actual"),
                    F.when(F.col("daily_time_spent_on_site") < F.lit(threshold), 1)
                     .otherwise(0).alias("predicted"))


def rule_click_confusion(spark: SparkSession, tables_dir: str, threshold: float = 60.0) -> DataFrame:
    """2 x 2 confusion counts of the rule "time on site below threshold means click"."""
    return confusion_matrix(_rule_predictions(spark, tables_dir, threshold), "actual",
                            "predicted", [0, 1])


def rule_click_accuracy(spark: SparkSession, tables_dir: str, threshold: float = 60.0) -> DataFrame:
    """Rows, accuracy and error rate of the fixed click rule."""
    p = _rule_predictions(spark, tables_dir, threshold)
    return p.agg(F.count(F.lit(1)).alias("rows"), accuracy("actual", "predicted").alias("accuracy"),
                 error_rate("actual", "predicted").alias("error_rate"))


# ------------------------------------------------------------------ ad-click model

def click_pipeline():
    """Unfitted pipeline: hour of visit, feature vector, logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    hour = SQLTransformer(statement="SELECT *, hour(visit_ts) AS hour FROM __THIS__")
    # "keep" lets a saved model score rows with a missing feature in the same
    # pass (their outputs are masked afterwards); training rows have none
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features",
                                handleInvalid="keep")
    lr = models.logistic_regression(features="features", label="label")
    return Pipeline(stages=[hour, assembler, lr])


def model_visits(raw: DataFrame) -> DataFrame:
    """Distinct visits with only the columns that the click model uses."""
    features = [c for c in MODEL_FEATURES if c != "hour"]
    return distinct_rows(raw, ["visit_id", "visit_ts", *features, "clicked_on_ad"])


def click_training_rows(distinct_visits: DataFrame) -> DataFrame:
    """The visits with every model feature present, with label and split."""
    v = distinct_visits.withColumn("hour", hour_of("visit_ts"))
    v = v.filter(all_present(MODEL_FEATURES)).drop("hour")
    v = v.withColumn("label", F.col("clicked_on_ad").cast("double"))
    return keyed_split(v, "visit_id", (0.7, 0.3), seed=CLICK_SPLIT_SEED)


def fit_click_model(distinct_visits: DataFrame):
    """Fit the ad-click pipeline on the train side of the keyed 70/30 split.

    Training goes over its rows many times, so ``distinct_visits`` should be kept
    (``materialise``).  Returns the model and all rows with their split.
    """
    rows = click_training_rows(distinct_visits)
    return click_pipeline().fit(rows.filter(F.col("split") == "train")), rows


def _scored(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    out = model.transform(rows)
    # from the margin, as the model's own value is 1 minus that of no click, which leaves
    # few digits of a small one
    margin = vector_to_array("rawPrediction")[1]
    return out.withColumn("probability", 1 / (1 + F.exp(-margin)))


def click_model_from(raw: DataFrame) -> DataFrame:
    """Held-out predictions of the ad-click model fitted on ``raw`` visits."""
    model, rows = fit_click_model(materialise(model_visits(raw)))
    test = _scored(model, rows.filter(F.col("split") == "test"))
    return test.select("visit_id", F.col("clicked_on_ad").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"), "probability")


def click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the ad-click model (test side of the keyed split)."""
    return click_model_from(visits(spark, tables_dir))


def click_model_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts (actual x predicted, zero cells included) of the ad-click
    model on its held-out visits."""
    return confusion_matrix(click_model(spark, tables_dir), "label", "prediction", [0, 1])


def click_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out size, accuracy and error rate of the ad-click model."""
    test = click_model(spark, tables_dir)
    return test.agg(F.count(F.lit(1)).alias("test_rows"),
                    accuracy("label", "prediction").alias("accuracy"),
                    error_rate("label", "prediction").alias("error_rate"))


def click_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted coefficients of the ad-click model, one row per term, and the intercept."""
    model, _ = fit_click_model(materialise(model_visits(visits(spark, tables_dir))))
    return linear_coefficients(spark, model.stages[-1], MODEL_FEATURES)


def score_visits(model, distinct_visits: DataFrame) -> DataFrame:
    """Click probability and predicted click for every distinct visit.

    Visits with a missing feature cannot be scored and get NULLs.
    """
    present = all_present([c for c in MODEL_FEATURES if c != "hour"] + ["visit_ts"])
    scored = _scored(model, distinct_visits.withColumn("_ok", present))
    return scored.select(
        "visit_id",
        F.when(F.col("_ok"), F.col("probability")).alias("probability"),
        F.when(F.col("_ok"), F.col("prediction").cast("int")).alias("prediction"))


def visit_click_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every visit with the ad-click model fitted on the same tables."""
    distinct_visits = materialise(model_visits(visits(spark, tables_dir)))
    model, _ = fit_click_model(distinct_visits)
    return score_visits(model, distinct_visits)


def click_model_job(spark: SparkSession, input_path: str, output_dir: str,
                    fmt: str | None = None) -> dict:
    """Fit the ad-click model and write the model, test predictions, confusion matrix
    and accuracy under ``output_dir``; returns the accuracy and test size."""
    raw = read_input(spark, input_path, "ad_visits", fmt)
    out = JobOutput(spark, output_dir, "click_model", input_path, fmt=fmt)
    if not out.done:
        model, rows = fit_click_model(materialise(model_visits(raw)))
        out.model(model, "model")
        test = _scored(model, rows.filter(F.col("split") == "test")).select(
            "visit_id", F.col("clicked_on_ad").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"), "probability")
        written = out.table(test, "test_predictions")
        out.table(confusion_matrix(written, "label", "prediction", [0, 1]), "confusion")
        out.table(written.agg(F.count(F.lit(1)).alias("test_rows"),
                              accuracy("label", "prediction").alias("accuracy")), "metrics")
        out.commit()
    return spark.read.parquet(out.path("metrics")).first().asDict()


def visit_scoring_job(spark: SparkSession, input_path: str, model_path: str, output_dir: str,
                      fmt: str | None = None) -> DataFrame:
    """Load a saved ad-click model and write scored visits (``<output_dir>/scored``)."""
    from pyspark.ml import PipelineModel
    raw = read_input(spark, input_path, "ad_visits", fmt)
    out = JobOutput(spark, output_dir, "visit_scoring", input_path, model_path, fmt=fmt)
    scored = out.table(score_visits(PipelineModel.load(model_path), model_visits(raw)), "scored")
    out.commit()
    return scored


# ------------------------------------------------------------------ reference SQL

VISITS_CTE = """
WITH v AS (SELECT DISTINCT * FROM ad_visits)"""

VISIT_DEDUPE_SQL = VISITS_CTE + """
SELECT * FROM v
"""

TOPIC_SLICE_SQL = VISITS_CTE + """
SELECT visit_id, substring(trim(ad_topic_line), 1, 12) AS head FROM v
"""

TOPIC_WORD_LISTS_SQL = VISITS_CTE + """,
w AS (
  SELECT visit_id,
         list_filter(string_split_regex(lower(ad_topic_line), ' +'), lambda x: x <> '') AS topic_words,
         coalesce(list_filter(string_split_regex(lower(city), ' +'), lambda x: x <> ''), [])
           AS city_words
  FROM v
)
SELECT visit_id, topic_words, list_concat(topic_words, city_words) AS words,
       list_concat(topic_words, city_words)[2] AS second_word
FROM w
"""

TOPIC_UNIQUE_WORDS_SQL = """
WITH w AS (
  SELECT DISTINCT lower(trim(country)) AS country,
         unnest(CASE WHEN trim(coalesce(ad_topic_line, '')) = '' THEN [NULL]
                ELSE list_filter(string_split_regex(lower(ad_topic_line), ' +'), lambda x: x <> '')
                END) AS word
  FROM ad_visits
)
SELECT country, CAST(count(word) AS INTEGER) AS n_words,
       coalesce(list_sort(list(word) FILTER (word IS NOT NULL)), []) AS words
FROM w GROUP BY country
"""

CLICK_RATE_BY_COUNTRY_HOUR_SQL = VISITS_CTE + """
SELECT lower(trim(country)) AS country, CAST(hour(visit_ts) AS INTEGER) AS hour,
       count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_rate
FROM v GROUP BY lower(trim(country)), hour(visit_ts)
"""

VISIT_FEATURES_ASSEMBLE_SQL = VISITS_CTE + """
SELECT visit_id,
       [CAST(daily_time_spent_on_site AS DOUBLE), CAST(age AS DOUBLE), area_income,
        daily_internet_usage, CAST(hour(visit_ts) AS DOUBLE), CAST(male AS DOUBLE)] AS features,
       CAST(clicked_on_ad AS DOUBLE) AS label
FROM v WHERE age IS NOT NULL AND area_income IS NOT NULL
"""

RULE_CLICK_CONFUSION_SQL = VISITS_CTE + """,
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)),
p AS (
  SELECT clicked_on_ad AS actual, CASE WHEN daily_time_spent_on_site < 60 THEN 1 ELSE 0 END
    AS predicted FROM v
)
SELECT g.actual, g.predicted, count(p.actual) AS n
FROM grid g LEFT JOIN p ON g.actual = p.actual AND g.predicted = p.predicted
GROUP BY g.actual, g.predicted
"""

RULE_CLICK_ACCURACY_SQL = VISITS_CTE + """
SELECT count(*) AS rows,
       avg(CASE WHEN clicked_on_ad = CASE WHEN daily_time_spent_on_site < 60 THEN 1 ELSE 0 END
                THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN clicked_on_ad = CASE WHEN daily_time_spent_on_site < 60 THEN 1 ELSE 0 END
                THEN 1.0 ELSE 0.0 END) AS error_rate
FROM v
"""

VISIT_PEARSON_MATRIX_SQL = VISITS_CTE + """,
f AS (
  SELECT CAST(daily_time_spent_on_site AS DOUBLE) AS x0, CAST(age AS DOUBLE) AS x1,
         area_income AS x2, daily_internet_usage AS x3, CAST(male AS DOUBLE) AS x4,
         CAST(clicked_on_ad AS DOUBLE) AS x5
  FROM v WHERE age IS NOT NULL AND area_income IS NOT NULL
),
long AS (
  SELECT i, j, CASE i WHEN 0 THEN x0 WHEN 1 THEN x1 WHEN 2 THEN x2 WHEN 3 THEN x3
                      WHEN 4 THEN x4 ELSE x5 END AS a,
               CASE j WHEN 0 THEN x0 WHEN 1 THEN x1 WHEN 2 THEN x2 WHEN 3 THEN x3
                      WHEN 4 THEN x4 ELSE x5 END AS b
  FROM f, range(6) r1(i), range(6) r2(j)
)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN CASE WHEN i = j THEN 1.0
                      ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END END AS corr
FROM long GROUP BY i, j
"""

VISIT_SPEARMAN_MATRIX_SQL = VISITS_CTE + """,
f AS (
  SELECT visit_id, CAST(daily_time_spent_on_site AS DOUBLE) AS x0, CAST(age AS DOUBLE) AS x1,
         area_income AS x2, daily_internet_usage AS x3, CAST(male AS DOUBLE) AS x4,
         CAST(clicked_on_ad AS DOUBLE) AS x5
  FROM v WHERE age IS NOT NULL AND area_income IS NOT NULL
),
r AS (
  SELECT rank() OVER (ORDER BY x0) + (count(*) OVER (PARTITION BY x0) - 1) / 2.0 AS x0,
         rank() OVER (ORDER BY x1) + (count(*) OVER (PARTITION BY x1) - 1) / 2.0 AS x1,
         rank() OVER (ORDER BY x2) + (count(*) OVER (PARTITION BY x2) - 1) / 2.0 AS x2,
         rank() OVER (ORDER BY x3) + (count(*) OVER (PARTITION BY x3) - 1) / 2.0 AS x3,
         rank() OVER (ORDER BY x4) + (count(*) OVER (PARTITION BY x4) - 1) / 2.0 AS x4,
         rank() OVER (ORDER BY x5) + (count(*) OVER (PARTITION BY x5) - 1) / 2.0 AS x5
  FROM f
),
long AS (
  SELECT i, j, CASE i WHEN 0 THEN x0 WHEN 1 THEN x1 WHEN 2 THEN x2 WHEN 3 THEN x3
                      WHEN 4 THEN x4 ELSE x5 END AS a,
               CASE j WHEN 0 THEN x0 WHEN 1 THEN x1 WHEN 2 THEN x2 WHEN 3 THEN x3
                      WHEN 4 THEN x4 ELSE x5 END AS b
  FROM r, range(6) r1(i), range(6) r2(j)
)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN stddev_samp(a) > 0 AND stddev_samp(b) > 0
            THEN CASE WHEN i = j THEN 1.0
                      ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END END AS corr
FROM long GROUP BY i, j
"""

CLICK_RATE_BY_AGE_BAND_SQL = VISITS_CTE + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, male, count(*) AS visits,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_rate
FROM v GROUP BY ALL
"""
