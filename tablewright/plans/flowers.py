"""Flower measurements: labelled vectors, per-species summaries, a perceptron.

A sample may be delivered more than once (same ``sample_id``, same values);
distinct samples often share all four measurements and all of them count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import models
from tablewright.operators.dedupe import distinct_rows
from tablewright.operators.evaluate import confusion_matrix
from tablewright.operators.features import (
    all_present, feature_array, keyed_split, label_decoder, label_index, to_vector)
from tablewright.operators.joins import frequency_split_join
from tablewright.operators.stats import feature_summary
from tablewright.session import materialise
from tablewright.sinks import JobOutput
from tablewright.sources.delimited import read_with_schema
from tablewright.sources.tables import read_input, read_table, table_schema

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPLIT_SEED = 1234


def samples(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct flower samples (copies of a sample removed), with all or some columns."""
    return distinct_rows(read_table(spark, tables_dir, "flower_samples"),
                         ["sample_id", *columns] if columns else None)


def species_label_index_from(distinct_samples: DataFrame) -> DataFrame:
    """Species vocabulary: most frequent first (ties alphabetical), numbered from 0."""
    return label_index(distinct_samples, "species", count_name="samples").select(
        "species", "samples", "label")


def species_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species with their sample counts and numeric labels (most frequent first)."""
    return species_label_index_from(samples(spark, tables_dir, "species"))


def flower_vectors_from(distinct_samples: DataFrame) -> DataFrame:
    """Complete samples as (label, features) rows; the label vocabulary counts all samples."""
    vocab = species_label_index_from(distinct_samples)
    complete = distinct_samples.filter(all_present(MEASUREMENTS))
    # a species may hold a large share of all samples; frequent ones are broadcast
    labelled = frequency_split_join(complete, vocab, ["species"], "samples")
    return labelled.select(
        "sample_id", "species", "label", feature_array(MEASUREMENTS).alias("features"))


def flower_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete samples as labelled feature arrays, ready for statistics and training."""
    return flower_vectors_from(materialise(samples(spark, tables_dir)))


def flower_vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance of each measurement per species."""
    complete = samples(spark, tables_dir).filter(all_present(MEASUREMENTS))
    return feature_summary(complete, ["species"], MEASUREMENTS)


def _perceptron_rows(distinct_samples: DataFrame) -> DataFrame:
    rows = flower_vectors_from(distinct_samples).withColumn("vec", to_vector("features"))
    return keyed_split(rows, "sample_id", (0.7, 0.3), SPLIT_SEED)


def fit_species_perceptron(distinct_samples: DataFrame, layers=(4, 5, 3, 3)):
    """Fit the perceptron on the train side of the keyed split; returns (model, rows)."""
    rows = materialise(_perceptron_rows(distinct_samples))
    mlp = models.multilayer_perceptron(list(layers), features="vec", label="label",
                                       block_size=128, max_iter=100, seed=1234)
    return mlp.fit(rows.filter(F.col("split") == "train")), rows


def species_perceptron_from(distinct_samples: DataFrame, layers=(4, 5, 3, 3)) -> DataFrame:
    """Held-out samples with their species and the predicted species."""
    distinct_samples = materialise(distinct_samples)
    model, rows = fit_species_perceptron(distinct_samples, layers)
    labels = [r["species"] for r in species_label_index_from(distinct_samples)
              .orderBy("label").select("species").collect()]
    decoded = label_decoder("prediction", "predicted_species", labels).transform(
        model.transform(rows.filter(F.col("split") == "test")))
    return decoded.select("sample_id", "species", "predicted_species")


def species_perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out species predictions of a 4-5-3-3 perceptron."""
    return species_perceptron_from(samples(spark, tables_dir))


def species_perceptron_job(spark: SparkSession, input_path: str, output_dir: str,
                           fmt: str | None = None) -> dict:
    """Read the measurement file, fit the perceptron, write model and predictions,
    and return the held-out accuracy.

    Headerless CSV input is read by position with the declared schema
    ``sample_id, sepal_length, sepal_width, petal_length, petal_width, species``.
    """
    if fmt == "csv" or input_path.rstrip("/").endswith(".csv"):
        raw = read_with_schema(spark, input_path, table_schema("flower_samples"))
    else:
        raw = read_input(spark, input_path, "flower_samples", fmt)
    out = JobOutput(spark, output_dir, "species_perceptron", input_path, fmt=fmt)
    if not out.done:
        distinct_samples = materialise(distinct_rows(raw))
        model, rows = fit_species_perceptron(distinct_samples)
        out.model(model, "model")
        labels = [r["species"] for r in species_label_index_from(distinct_samples)
                  .orderBy("label").select("species").collect()]
        test = label_decoder("prediction", "predicted_species", labels).transform(
            model.transform(rows.filter(F.col("split") == "test")))
        out.table(test.select("sample_id", "species", "predicted_species"), "test_predictions")
        out.commit()
    written = spark.read.parquet(out.path("test_predictions"))
    return written.agg(F.count(F.lit(1)).alias("test_rows"),
                       F.avg((F.col("species") == F.col("predicted_species")).cast("double"))
                       .alias("accuracy")).first().asDict()


def flower_file_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Train and test the perceptron on headerless text with four measurements and a species.

    The file has no ids; equal lines are separate samples.  Writes the model, the test
    accuracy and the returned table: test samples per species and predicted species,
    pairs without samples included.
    """
    out = JobOutput(spark, output_dir, "flower_file", input_path)
    if not out.done:
        fields = ", ".join(f"{m} DOUBLE" for m in MEASUREMENTS) + ", species STRING"
        lines = materialise(read_with_schema(spark, input_path, fields)
                            .withColumn("sample_id", F.monotonically_increasing_id()))
        model, rows = fit_species_perceptron(lines)
        out.model(model, "model")
        names = [r["species"] for r in species_label_index_from(lines)
                 .orderBy("label").select("species").collect()]
        counts = confusion_matrix(model.transform(rows.filter(F.col("split") == "test")),
                                  "label", "prediction", range(len(names)))
        species = F.array(*map(F.lit, names))
        confusion = out.table(counts.select(
            F.get(species, F.col("actual")).alias("species"),
            F.get(species, F.col("predicted")).alias("predicted_species"),
            F.col("n").alias("samples")), "confusion")
        right = F.sum(F.when(F.col("species") == F.col("predicted_species"), F.col("samples")))
        out.table(confusion.agg(F.sum("samples").alias("test_rows"),
                                F.try_divide(right, F.sum("samples")).alias("accuracy")), "accuracy")
        out.commit()
    return spark.read.parquet(out.path("confusion"))


# ------------------------------------------------------------------ reference SQL

SAMPLES_CTE = """
WITH s AS (SELECT DISTINCT * FROM flower_samples),
vocab AS (
  SELECT species, count(*) AS samples,
         CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS label
  FROM s GROUP BY species
)"""

SPECIES_LABEL_INDEX_SQL = SAMPLES_CTE + """
SELECT species, samples, label FROM vocab
"""

FLOWER_VECTORS_SQL = SAMPLES_CTE + """
SELECT s.sample_id, s.species, v.label,
       [s.sepal_length, s.sepal_width, s.petal_length, s.petal_width] AS features
FROM s JOIN vocab v ON s.species = v.species
WHERE s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
  AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL
"""

FLOWER_VECTOR_SUMMARY_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM flower_samples
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
long AS (
  SELECT species, 'sepal_length' AS feature, sepal_length AS x FROM s
  UNION ALL SELECT species, 'sepal_width', sepal_width FROM s
  UNION ALL SELECT species, 'petal_length', petal_length FROM s
  UNION ALL SELECT species, 'petal_width', petal_width FROM s
)
SELECT species, feature, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance
FROM long GROUP BY species, feature
"""
