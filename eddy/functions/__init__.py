"""Column expressions shared by the jobs. Every function returns a pyspark Column."""

from eddy.functions.numbers import decimal_double, strict_int, strict_long
from eddy.functions.text import (
    WORD_SEPARATOR,
    is_blank,
    split_fields,
    trim_control,
    word_tokens,
)
from eddy.functions.time import be_long_bytes, epoch_ms, floor_ms, ms_to_ts

__all__ = [
    "WORD_SEPARATOR",
    "be_long_bytes",
    "decimal_double",
    "epoch_ms",
    "floor_ms",
    "is_blank",
    "ms_to_ts",
    "split_fields",
    "strict_int",
    "strict_long",
    "trim_control",
    "word_tokens",
]
