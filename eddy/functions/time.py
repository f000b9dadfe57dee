"""Time arithmetic on epoch milliseconds, kept in integers so windows align to the epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch milliseconds that a TIMESTAMP (64-bit microseconds) can hold.
MIN_TS_MS = -9223372036854775
MAX_TS_MS = 9223372036854775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds (BIGINT)."""
    return F.unix_millis(_col(ts))


def floor_ms(ms: Column | str, width_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``width_ms`` (also for negative times); NULL
    when the result does not fit 64 bits."""
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms)))


def window_end_ms(ms: Column | str, width_ms: int) -> Column:
    """End of the tumbling window that holds ``ms``; NULL when it does not fit 64 bits."""
    ms = _col(ms)
    return F.try_add(ms, F.lit(width_ms) - F.pmod(ms, F.lit(width_ms)))


def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP; NULL when no TIMESTAMP can hold them."""
    ms = _col(ms)
    return F.when(ms.between(MIN_TS_MS, MAX_TS_MS), F.timestamp_millis(ms))


def be_long_bytes(value: Column | str) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement (the Kafka long serializer layout)."""
    return F.unhex(F.lpad(F.hex(_col(value)), 16, "0"))
