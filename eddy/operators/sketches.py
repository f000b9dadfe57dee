"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches layout).

A sketch per key and time bucket is small (a few KB at lgK 14, about 0.8% standard error) and
unions exactly, so "distinct over any range of buckets" is answered by merging stored sketches
instead of rescanning rows.  The same aggregate runs on batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms, floor_ms, ms_to_ts

LG_K = 14


def sketch_item(item: Column | str) -> Column:
    """The value fed to a sketch: the item as text behind a fixed one-character prefix.

    The sketch library skips empty strings; the prefix keeps the empty string a countable
    item while leaving distinct items distinct.  NULL stays NULL and is not counted.
    """
    c = F.col(item) if isinstance(item, str) else item
    return F.concat(F.lit("v"), c.cast("string"))


def bucket_sketch_agg(df: DataFrame, keys: Sequence[str], item: str, ts: Column | str, width_ms: int,
                      lg_k: int = LG_K) -> DataFrame:
    """keys..., bucket_start, sketch: one sketch of ``item`` per key and ``width_ms`` bucket.

    Works on streams too (update mode re-emits a bucket's merged sketch when it changes).
    """
    t = epoch_ms(F.col(ts) if isinstance(ts, str) else ts)
    b = df.withColumn("bucket_start", ms_to_ts(floor_ms(t, width_ms)))
    return b.groupBy(*keys, "bucket_start").agg(F.hll_sketch_agg(sketch_item(item), lg_k).alias("sketch"))


def with_estimate(sketches: DataFrame, out: str = "est") -> DataFrame:
    """Add the sketch's distinct-count estimate as a double."""
    return sketches.withColumn(out, F.hll_sketch_estimate("sketch").cast("double"))


def bucket_sketches(df: DataFrame, keys: Sequence[str], item: str, ts: Column | str, width_ms: int,
                    lg_k: int = LG_K) -> DataFrame:
    """One sketch of ``item`` per key and ``width_ms`` bucket: keys..., bucket_start, sketch, est."""
    return with_estimate(bucket_sketch_agg(df, keys, item, ts, width_ms, lg_k))


def distinct_estimate(df: DataFrame, keys: Sequence[Column | str], item: str, out: str,
                      lg_k: int = LG_K) -> DataFrame:
    """Approximate number of distinct ``item`` per key, from a sketch built map-side."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_item(item), lg_k)).cast("double").alias(out))


def last_n_buckets(sketches: DataFrame, key: str, n: int, width_ms: int,
                   out: str = "approx_distinct") -> DataFrame:
    """Merge, per key, the ``n`` bucket slots ending at that key's latest bucket.

    Empty slots count towards ``n``.  Returns key, last_bucket, ``out``.  The merge always
    reads the stored sketches, so a new bucket is never hidden behind an older merge.  The
    latest bucket per key is an aggregate joined back (not a window over each key's history),
    and the union of sketches aggregates map-side, so a key with a long history is not held
    in one task.
    """
    last = sketches.groupBy(key).agg(F.max("bucket_start").alias("last_bucket"))
    span_ms = (n - 1) * width_ms
    recent = (sketches.join(last, key)
              .where(epoch_ms("bucket_start") >= epoch_ms("last_bucket") - F.lit(span_ms)))
    return (recent.groupBy(key, "last_bucket")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias(out)))


def lookup_keys(result: DataFrame, key: str, requested: DataFrame, out: str = "approx_distinct") -> DataFrame:
    """The result for each row of ``requested``, repeated and NULL keys included; unknown keys get 0."""
    return requested.join(result, key, "left").select(*requested.columns, F.coalesce(out, F.lit(0.0)).alias(out))
