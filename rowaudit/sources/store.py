"""A store of published tiers that changes all at once or not at all.

Every run writes its rows to a folder of its own. Only when they are complete
does a small log name the run, and readers follow the log, so a run that fails
midway changes nothing. Runs either replace all earlier ones or add to them.

    <store>/log             one row per published run
    <store>/data/run=<id>   the run's rows, partitioned by Tier
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowaudit.session import path_exists, setting
from rowaudit.sources.schemas import PUBLISHED_TIERS

LOG = (
    T.StructType()
    .add("number", "long")
    .add("run", "string")
    .add("replaces", "boolean")
    .add("staged_until", "timestamp_ntz")
)
_STORED = T.StructType(PUBLISHED_TIERS.fields + [T.StructField("run", T.StringType())])


class IncompleteRun(RuntimeError):
    """A run's rows are not numbered as they should be; it was not published."""


class TierStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = posixpath.join(folder, "log")
        self.data = posixpath.join(folder, "data")

    def exists(self) -> bool:
        return path_exists(self.spark, self.log)

    def runs(self) -> list[Row]:
        """The runs that readers see, oldest first: the last that replaced the others, and those added since."""
        if not self.exists():
            return []
        every = self.spark.read.schema(LOG).parquet(self.log).orderBy("number").collect()
        first = max((place for place, run in enumerate(every) if run.replaces), default=0)
        return every[first:]

    def _rows(self, runs: list[str]) -> DataFrame:
        stored = self.spark.read.schema(_STORED).parquet(self.data)
        return stored.where(F.col("run").isin(runs)).select(*PUBLISHED_TIERS.fieldNames())

    def read(self) -> DataFrame:
        """Both tiers in published layout; an empty tier reads as no rows."""
        return self._rows([run.run for run in self.runs()])

    def write(self, published: DataFrame, replace: bool = True, staged_until=None, dense: bool = False) -> DataFrame:
        """Publish the rows as a new run and return them as read back.

        ``replace``: instead of all that was published before, else beside it.
        ``dense``: refuse the run unless each tier's ids can be 1 to its number of
        rows. ``staged_until`` notes up to which staging time the run has read.
        """
        run = f"r{uuid.uuid4().hex}"
        # With a file open for each tier, tasks need not sort their rows by tier, which would take memory for all of them.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "8"):
            published.select(*PUBLISHED_TIERS.fieldNames()).write.partitionBy("Tier").parquet(f"{self.data}/run={run}")
        rows = self._rows([run])
        if dense:
            ids = F.col("Row_ID").cast("decimal(38,0)")
            found = rows.groupBy("Tier").agg(F.count("*").alias("n"), F.min(ids).alias("low"), F.max(ids).alias("high"), F.sum(ids).alias("total"))
            for tier in found.collect():
                if (tier.low, tier.high, tier.total) != (1, tier.n, tier.n * (tier.n + 1) // 2):
                    raise IncompleteRun(f"{tier.Tier}: {tier.n} rows are not numbered 1 to {tier.n}; nothing was published")
        earlier = self.runs()
        entry = (earlier[-1].number + 1 if earlier else 1, run, replace, staged_until)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(self.log)
        return rows
