"""A left join over two inputs that both arrive over time, as a changelog of adds and withdrawals.

When a left row arrives it joins every right row that has already arrived with its key, or,
if none has, it is added padded with NULLs.  When a right row arrives, every earlier left row
with its key gains a matched row; a left row still padded first withdraws its padded row.  The
adds minus the withdrawals always equal the settled left join.

:func:`changelog_left_join` derives the complete changelog from arrival times in one batch
plan; the streaming job in ``eddy.streaming.changelog`` produces the same rows incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.joins import maybe_broadcast


def changelog_left_join(left: DataFrame, right: DataFrame, key: str, left_id: str, left_ts: str,
                        right_ts: str, left_cols: Sequence[str], right_cols: Sequence[str],
                        new_flag: str | None = None) -> DataFrame:
    """Changelog rows: left_cols..., right_cols..., is_add, change_ts.

    ``left_id`` identifies a left row.  At equal times right rows count as arrived first.
    With ``new_flag`` (a boolean column on both sides), only the changes caused by rows flagged
    new are returned: a matched add is caused by whichever row arrived second, a padded add by
    its left row, and a withdrawal by the right row that ends the padding.
    """
    flag = [new_flag] if new_flag else []
    l = left.select(*dict.fromkeys([left_id, key, left_ts, *left_cols, *flag]))
    r = right.select(key, F.col(right_ts).alias("_rts"), *right_cols,
                     *[F.col(new_flag).alias("_r_new")] if new_flag else [])
    pairs = l.join(maybe_broadcast(r), key, "inner")
    before = F.col("_rts") <= F.col(left_ts)
    matched = pairs.select(*left_cols, *right_cols, F.lit(True).alias("is_add"),
                           F.when(before, F.col(left_ts)).otherwise(F.col("_rts")).alias("change_ts"),
                           *[F.when(before, F.col(new_flag)).otherwise(F.col("_r_new")).alias("_cause")]
                           if new_flag else [])
    first_after = F.min(F.when(~before, F.struct(F.col("_rts").alias("t"),
                                                  *[F.col("_r_new").alias("n")] if new_flag else [])))
    per_left = pairs.groupBy(left_id).agg(F.max(before).alias("_has_before"), first_after.alias("_first_after"))
    state = l.join(per_left, left_id, "left").where(~F.coalesce("_has_before", F.lit(False)))
    nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    padded_add = state.select(*left_cols, *nulls, F.lit(True).alias("is_add"), F.col(left_ts).alias("change_ts"),
                              *[F.col(new_flag).alias("_cause")] if new_flag else [])
    padded_withdraw = state.where(F.col("_first_after").isNotNull()).select(
        *left_cols, *nulls, F.lit(False).alias("is_add"), F.col("_first_after.t").alias("change_ts"),
        *[F.col("_first_after.n").alias("_cause")] if new_flag else [])
    out = matched.unionByName(padded_add).unionByName(padded_withdraw)
    return out.where(F.col("_cause")).drop("_cause") if new_flag else out
