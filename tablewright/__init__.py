"""tablewright: table analytics and model training on Spark DataFrames.

The package is a set of plain functions over DataFrames:

* ``sources``    — reading the raw tables, delimited text and sparse labelled lines;
* ``functions``  — column expressions (text, arrays, maps, hashing, calendar parts);
* ``operators``  — relational building blocks (deduplication, aggregates, windows,
  ordering, statistics, feature preparation, evaluation);
* ``models``     — thin, explicit wrappers around ``pyspark.ml`` estimators;
* ``plans``      — the analyses themselves, one function per report, each taking a
  ``SparkSession`` and the folder that holds the input tables;
* ``streaming``  — Structured Streaming jobs over arriving visit and quote files.
"""

__version__ = "0.1.0"
