"""State that a ``foreachBatch`` stream keeps in tables of the shared folder.

Micro-batches are numbered without gaps.  Batch ``n`` reads the version that batch ``n - 1`` wrote and
writes its own; a replayed batch does the same again.  So a restart from the checkpoint neither loses
nor repeats anything, and a batch reads one version, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms


class StateTable:
    """A table that each micro-batch replaces, with its columns as DDL."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema = path, schema
        self._written: list[str] = []

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """The version written by batch ``version``; empty before the first batch."""
        if version < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={version}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write this batch's version, and drop those of this run that no replay can need any more."""
        target = f"{self.path}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(target)
        self._written = [p for p in self._written if p != target] + [target]
        while len(self._written) > 2:
            old = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def latest(self, spark: SparkSession) -> int:
        """The newest version of a table that is never empty, or -1."""
        try:
            newest = spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0]
        except AnalysisException:
            return -1
        return -1 if newest is None else newest


class ArrivalOrder:
    """Hands on the rows of a topic in the order in which they arrived, across its partitions.

    A consumer may read one partition far ahead of another.  Each partition has a clock: the
    largest arrival time read from it, less ``lag_ms`` for records that come out of order within
    their partition.  Rows are held back until the clocks of all ``partitions`` have passed them.
    """

    def __init__(self, clock: str, partition: str, partitions: int, lag_ms: int, path: str, schema: str):
        self.clock, self.partition, self.partitions, self.lag_ms = clock, partition, partitions, lag_ms
        self.held = StateTable(f"{path}/held", schema)
        self.clocks = StateTable(f"{path}/clocks", "source INT, ms BIGINT")

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows that are due now, from this batch and earlier ones; the others are kept."""
        spark = batch.sparkSession
        seen = batch.groupBy(F.col(self.partition).alias("source")).agg(F.max(epoch_ms(self.clock)).alias("ms"))
        clocks = (self.clocks.read(spark, batch_id - 1).unionByName(seen).groupBy("source").agg(F.max("ms").alias("ms")).collect())
        self.clocks.write(spark.createDataFrame(clocks, self.clocks.schema).coalesce(1), batch_id)
        rows = self.held.read(spark, batch_id - 1).unionByName(batch)
        passed = min((c["ms"] for c in clocks), default=0) - self.lag_ms
        due = epoch_ms(self.clock) < passed if len(clocks) >= self.partitions else F.lit(False)
        self.held.write(rows.where(~due), batch_id)
        return rows.where(due)

    def waiting(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows still held back after batch ``version``."""
        return self.held.read(spark, version)
