"""Parsers that turn raw lines and topic records into typed rows.

Every parser returns the typed rows and keeps the source position (file and line, or topic
partition and offset).  ``*_with_status`` variants also return an ``is_malformed`` flag so a
job can route bad input to a quarantine table instead of failing: see :func:`split_quarantine`.
All parsing is Column expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.numbers import decimal_double, strict_int, strict_long
from eddy.functions.text import is_blank, split_fields, trim_control
from eddy.functions.time import epoch_ms


def split_quarantine(df: DataFrame, flag: str = "is_malformed") -> tuple[DataFrame, DataFrame]:
    """Split rows on a malformed flag into (good rows without the flag, bad rows)."""
    return df.where(~F.col(flag)).drop(flag), df.where(F.col(flag))


# ---------------------------------------------------------------------------------------------
# Hotel-visit topic records: value "USER_PAYLOAD".

def strict_json(text: Column) -> Column:
    """The text as a VARIANT, or NULL unless all of it is one JSON value.

    The parser itself ignores what follows the first value.  Inside both brackets and braces,
    anything but a single value is an error.
    """
    single = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
              & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(single, F.try_parse_json(text))


def decode_visit_text(df: DataFrame) -> DataFrame:
    """Add ``text`` (value as UTF-8, invalid bytes replaced by U+FFFD), ``user`` and ``payload``.

    ``user`` is the text before the first ``_``; ``payload`` the text between the first and
    second ``_`` (or to the end).  ``is_malformed`` marks NULL values, values without ``_`` and
    values with only ``_`` characters after the first one.
    """
    text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    cut = F.instr(text, "_")
    rest = F.substring(text, cut + 1, 2147483647)
    return (df.withColumn("text", text)
            .withColumn("user", F.substring_index(text, "_", 1))
            .withColumn("payload", F.substring_index(rest, "_", 1))
            .withColumn("is_malformed", F.coalesce(~((cut > 0) & rest.rlike("[^_]")), F.lit(True))))


def visits_with_status(records: DataFrame) -> DataFrame:
    """Decoded visit events plus ``is_malformed``.

    Columns: kafka_partition, kafka_offset, event_ms, epoch_s, dc, type, persona, src_partition,
    user, payload, document (VARIANT; NULL when the payload is not valid JSON), is_malformed.
    """
    d = decode_visit_text(records)
    ms = epoch_ms("broker_ts")
    return d.select(
        "kafka_partition", "kafka_offset",
        ms.alias("event_ms"),
        F.floor(ms / 1000).cast("bigint").alias("epoch_s"),
        F.lit(None).cast("string").alias("dc"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("persona"),
        F.lit(0).alias("src_partition"),
        F.when(~F.col("is_malformed"), F.col("user")).alias("user"),
        F.when(~F.col("is_malformed"), F.col("payload")).alias("payload"),
        F.when(~F.col("is_malformed"), strict_json(F.col("payload"))).alias("document"),
        "is_malformed",
    )


def visits(records: DataFrame, keep: tuple[str, ...] = ("broker_ts",)) -> DataFrame:
    """Decodable visits only: ``user``, ``payload`` plus the record columns in ``keep``."""
    d = decode_visit_text(records)
    return d.where(~F.col("is_malformed")).select(*keep, "user", "payload")


def _variant_long(v: Column) -> Column:
    """The value when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def payload_fields(payload: Column) -> tuple[Column, Column, Column]:
    """(hotel, nights, channel) from a payload that is a bare JSON integer or a JSON object."""
    doc = strict_json(payload)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    hotel_field = F.try_variant_get(doc, "$.hotel", "variant")
    nights_field = F.try_variant_get(doc, "$.nights", "variant")
    channel_field = F.try_variant_get(doc, "$.channel", "variant")
    hotel = F.coalesce(_variant_long(doc), F.when(is_object, _variant_long(hotel_field)))
    nights = F.when(is_object, _variant_long(nights_field))
    channel = F.when(is_object & (F.schema_of_variant(channel_field) == "STRING"),
                     F.try_variant_get(channel_field, "$", "string"))
    return hotel, nights, channel


# ---------------------------------------------------------------------------------------------
# Comma-separated member lines "id,name,dept_id".

def members_with_status(lines: DataFrame) -> DataFrame:
    """kafka_offset, broker_ts, member_id, name, dept_id (first three fields, untrimmed)."""
    f = split_fields("line", ",")
    return lines.select(
        "kafka_offset", "broker_ts",
        F.get(f, 0).alias("member_id"), F.get(f, 1).alias("name"), F.get(f, 2).alias("dept_id"),
        F.coalesce(F.size(f) < 3, F.lit(True)).alias("is_malformed"))


def members(lines: DataFrame) -> DataFrame:
    good, _ = split_quarantine(members_with_status(lines))
    return good


# ---------------------------------------------------------------------------------------------
# Space-separated order lines "id buyer book price".

def purchases_with_status(lines: DataFrame) -> DataFrame:
    """file_name, line_no, order_id BIGINT, buyer, book, price DOUBLE, is_malformed."""
    f = split_fields("line", " ")
    order_id = strict_long(F.get(f, 0))
    price = decimal_double(F.get(f, 3))
    bad = (F.size(f) < 4) | order_id.isNull() | price.isNull()
    return lines.select(
        "file_name", "line_no", order_id.alias("order_id"), F.get(f, 1).alias("buyer"),
        F.get(f, 2).alias("book"), price.alias("price"),
        F.coalesce(bad, F.lit(True)).alias("is_malformed"))


def purchases(lines: DataFrame) -> DataFrame:
    good, _ = split_quarantine(purchases_with_status(lines))
    return good


# ---------------------------------------------------------------------------------------------
# Space-separated player statistics lines.

SCORER_FIELDS = ["rank", "player", "club", "appearances", "goals", "assists", "shots_on_target",
                 "free_kicks", "fouls", "yellow_cards", "red_cards"]


def scorers_with_status(lines: DataFrame) -> DataFrame:
    """All eleven typed fields plus file_name, line_no and is_malformed."""
    f = split_fields("line", " ")
    cols, bad = [], F.size(f) < len(SCORER_FIELDS)
    for i, name in enumerate(SCORER_FIELDS):
        if name in ("player", "club"):
            cols.append(F.get(f, i).alias(name))
        else:
            v = strict_int(F.get(f, i))
            bad = bad | v.isNull()
            cols.append(v.alias(name))
    return lines.select("file_name", "line_no", *cols, F.coalesce(bad, F.lit(True)).alias("is_malformed"))


def scorers(lines: DataFrame) -> DataFrame:
    good, _ = split_quarantine(scorers_with_status(lines))
    return good


# ---------------------------------------------------------------------------------------------
# Metric lines "(name,num,etime)", parsed leniently.

def metrics_lenient(lines: DataFrame, fallback_ms: Column | None = None) -> DataFrame:
    """Non-blank metric lines as kafka_partition, kafka_offset, etime, name, num, is_malformed.

    Parentheses are deleted and the rest split on commas.  ``name`` is the first field trimmed of
    control characters and spaces.  ``num`` and ``etime`` must be strict 64-bit integers; if
    either is missing or invalid the row is malformed, ``num`` becomes 0 and ``etime`` the
    fallback (by default the broker time in milliseconds).  ``broker_ts`` is kept.
    """
    fallback = epoch_ms("broker_ts") if fallback_ms is None else fallback_ms
    f = F.split(F.regexp_replace("line", "[()]", ""), ",")
    num, etime = strict_long(F.get(f, 1)), strict_long(F.get(f, 2))
    ok = num.isNotNull() & etime.isNotNull()
    return lines.where(~is_blank("line")).select(
        "kafka_partition", "kafka_offset", "broker_ts",
        F.when(ok, etime).otherwise(fallback).alias("etime"),
        F.coalesce(trim_control(F.get(f, 0)), F.lit("")).alias("name"),
        F.when(ok, num).otherwise(F.lit(0).cast("bigint")).alias("num"),
        (~ok).alias("is_malformed"))


# ---------------------------------------------------------------------------------------------
# Socket lines "key,event_ms".

def keyed_with_status(lines: DataFrame) -> DataFrame:
    """arrival_seq, arrival_ts, key (untrimmed), event_ms (any 64-bit integer), is_malformed."""
    f = split_fields("line", ",")
    ms = strict_long(F.get(f, 1))
    bad = (F.size(f) < 2) | ms.isNull()
    return lines.select("arrival_seq", "arrival_ts", F.get(f, 0).alias("key"), ms.alias("event_ms"),
                        F.coalesce(bad, F.lit(True)).alias("is_malformed"))


def keyed(lines: DataFrame) -> DataFrame:
    good, _ = split_quarantine(keyed_with_status(lines))
    return good
