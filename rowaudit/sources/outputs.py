"""Folders of result files that a job can write again and again.

Every run writes to a folder of its own. Only when all its files are complete does
a small log name the run, so a run that fails midway leaves the last one in place.

    <folder>/log         one row per complete run
    <folder>/runs/<id>   the run's files
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowaudit.session import path_exists

_LOG = "number long, run string"


def _runs(spark: SparkSession, folder: str):
    return spark.read.schema(_LOG).parquet(posixpath.join(folder, "log"))


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder for one run's files. Readers find it once the block ends without an error."""
    run = uuid.uuid4().hex
    yield posixpath.join(folder, "runs", run)
    log = posixpath.join(folder, "log")
    number = (_runs(spark, folder).agg(F.max("number")).first()[0] or 0) + 1 if path_exists(spark, log) else 1
    spark.createDataFrame([(number, run)], _LOG).coalesce(1).write.mode("append").parquet(log)


def latest_output(spark: SparkSession, folder: str) -> str:
    """Where the files of the last complete run below ``folder`` are."""
    run = _runs(spark, folder).orderBy(F.col("number").desc(), "run").first()
    return posixpath.join(folder, "runs", run.run)
