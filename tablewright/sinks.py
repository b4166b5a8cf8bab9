"""Writing job outputs so that reruns are safe and nothing is ever deleted.

A run is known by what it depends on: the job, its parameters, and the path, size and
modification time of every input file.  Its tables lie in ``<output>/run=<fingerprint>``.
A rewritten input or another parameter is another run with a folder of its own.  The
same run again returns the tables it finds there; if it was stopped half-way, finished
tables are kept and the others are written anew beside the unfinished ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or a folder) exists, on any Hadoop file system."""
    files, at = _file_system(spark, path)
    return bool(files.exists(at))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder; none if there is no such folder."""
    files, at = _file_system(spark, path)
    return [s.getPath().getName() for s in files.listStatus(at)] if files.exists(at) else []


def run_fingerprint(spark: SparkSession, job: str, inputs: list[str], **parameters) -> str:
    """A short hash of a job, its parameters and the state of its input files.

    The files' names and times are combined on the executors; none is opened.
    """
    state = []
    for path in inputs:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        state.append(tuple(files.agg(F.count("*"), F.sum(F.xxhash64(
            "path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)"))).first()))
    return hashlib.sha256(repr((job, state, sorted(parameters.items()))).encode()).hexdigest()[:16]


class JobOutput:
    """The output folder of one run of a job."""

    def __init__(self, spark: SparkSession, output_dir: str, job: str, *inputs: str, **parameters):
        self.spark = spark
        self.folder = f"{output_dir.rstrip('/')}/run={run_fingerprint(spark, job, list(inputs), **parameters)}"
        self.done = path_exists(spark, f"{self.folder}/{FINISHED}")

    def _find(self, name: str) -> tuple[str, bool]:
        """Where a table is, if finished, or else a place where nothing is yet."""
        path, attempt = f"{self.folder}/{name}", 1
        while path_exists(self.spark, path):
            if path_exists(self.spark, f"{path}/{FINISHED}"):
                return path, True
            attempt += 1
            path = f"{self.folder}/{name}-{attempt}"
        return path, False

    def _finish(self, path: str) -> None:
        files, at = _file_system(self.spark, f"{path}/{FINISHED}")
        files.create(at, True).close()

    def path(self, name: str) -> str:
        """Where a table or model of this run is."""
        return self._find(name)[0]

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` unless that is finished; returns what is written."""
        path, finished = self._find(name)
        if not finished:
            df.write.parquet(path)
        return self.spark.read.parquet(path)

    def model(self, model, name: str) -> str:
        """Save a fitted model unless that is finished; returns its path."""
        path, finished = self._find(name)
        if not finished:
            model.write().save(path)
            self._finish(path)
        return path

    def commit(self) -> None:
        """Record that every table of this run is written."""
        self._finish(self.folder)
