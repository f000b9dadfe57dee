"""User code over partitions and key groups, through Arrow batches.

``map_partitions`` runs a set-up step once per task and then a function over each Arrow-backed
pandas batch.  ``cogroup`` hands a user function both sides' rows of each key.  Prefer Column
expressions; use these when the logic has no built-in form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_partitions(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``setup()`` once per task, then ``fn(state, batch)`` for each batch of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)
    return df.mapInPandas(run, schema)


def cogroup(left: DataFrame, right: DataFrame, key: str,
            fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(left_rows, right_rows)`` once per key present on either side.

    Both sides of a key meet in one task, so reduce each side per key first when keys are hot.
    """
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(fn, schema)
