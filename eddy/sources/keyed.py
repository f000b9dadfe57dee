"""Tables that a stream adds to, one part per micro-batch, and that are merged on reading.

A batch writes a summary of its own rows only, so nothing that the stream keeps grows with its age.
Every few batches the parts are folded into one whole, so the number of files that a reader or the
next batch opens stays bounded.  A part lives in its own folder ``batch_id=<n>``: a replayed batch
replaces it, so a restart neither loses nor counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class PartsTable:
    """Rows added by micro-batches, with ``schema`` as DDL.

    ``fold`` merges the rows of several parts.  With ``bucket``, rows are stored by hash bucket of
    that column, and a reader that asks for some values opens their buckets only.
    """

    def __init__(self, path: str, schema: str, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 bucket: str | None = None, buckets: int = 16, every: int = 16):
        self.path, self.schema, self.fold = path.rstrip("/"), schema, fold
        self.bucket, self.buckets, self.every = bucket, buckets, every
        self._written: list[tuple[str, int]] = []

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the batches with a part, or with a whole."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/kind={kind}")
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(name.split("=")[1]) for name in names if name.startswith("batch_id="))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        if self.bucket:
            # One task writes a bucket, so a part has one file for each.
            rows = rows.withColumn("bucket", self.bucket_of(F.col(self.bucket))).repartition("bucket")
        saved = rows.write.mode("overwrite")
        (saved.partitionBy("bucket") if self.bucket else saved).parquet(f"{self.path}/kind={kind}/batch_id={batch_id}")
        self._written.append((kind, batch_id))

    def bucket_of(self, value: Column) -> Column:
        return F.pmod(F.hash(value), F.lit(self.buckets))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch; every few batches, fold all parts so far."""
        spark = rows.sparkSession
        self._write(rows.select(*[c.split()[0] for c in self.schema.split(", ")]), "parts", batch_id)
        if batch_id % self.every == self.every - 1:
            self._write(self.fold(self.rows(spark, batch_id)), "whole", batch_id)
            # A replay of this batch still needs the whole before and the parts since.  What this run wrote before goes.
            before = batch_id - self.every
            for kind, number in [(k, n) for k, n in self._written if n < before or (n == before and k == "parts")]:
                old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/kind={kind}/batch_id={number}")
                old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
                self._written.remove((kind, number))

    def rows(self, spark: SparkSession, last: int | None = None, values: DataFrame | None = None) -> DataFrame:
        """The rows stored up to batch ``last`` (default: all), not merged across parts.

        ``values``, a table with one column, limits the buckets that are opened to those of its values.
        """
        # The whole of the last batch itself may be half written when that batch is replayed.
        whole = [n for n in self._batches(spark, "whole") if last is None or n < last][-1:]
        parts = [n for n in self._batches(spark, "parts") if n > (whole or [-1])[0] and (last is None or n <= last)]
        paths = [f"{self.path}/kind=whole/batch_id={n}" for n in whole] + [f"{self.path}/kind=parts/batch_id={n}" for n in parts]
        if not paths:
            return spark.createDataFrame([], self.schema)
        schema = f"{self.schema}, bucket INT" if self.bucket else self.schema
        found = spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        if values is not None:
            wanted = values.select(self.bucket_of(F.col(values.columns[0])).alias("bucket")).distinct().collect()
            found = found.where(F.col("bucket").isin([r["bucket"] for r in wanted]))
        return found.drop("kind", "batch_id", "bucket")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of now, merged."""
        return self.fold(self.rows(spark))


def merged_by(keys: Sequence[str], values: dict[str, Callable[[str], Column]]) -> Callable[[DataFrame], DataFrame]:
    """A ``fold`` that keeps one row per key; ``values`` maps each other column to the aggregate that merges it."""
    return lambda rows: rows.groupBy(*keys).agg(*[merge(name).alias(name) for name, merge in values.items()])
