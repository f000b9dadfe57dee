"""Hotel-visit topic jobs: decoding, payload fields, distinct hotels, sketches, lateness.

A visit record's value is ``USER_PAYLOAD``; the payload is a hotel id or a JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms
from eddy.operators.companions import companions
from eddy.operators.hot_items import top_items
from eddy.operators.lateness import is_late, with_watermark_before
from eddy.operators.parse import payload_fields, visits, visits_with_status
from eddy.operators.joins import maybe_broadcast
from eddy.operators.sessions import sessions
from eddy.operators.sketches import (
    bucket_sketch_agg,
    bucket_sketches,
    distinct_estimate,
    last_n_buckets,
    lookup_keys,
    with_estimate,
)
from eddy.session import run_dir
from eddy.sources.keyed import PartsTable, merged_by
from eddy.operators.windows import tumbling_agg
from eddy.sources.tables import read_table, stream_table
from eddy.streaming.jobs import append_files, merge_into, run_until_done
from eddy.sources.topics import to_topic_records

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]
BUCKET_MS = 20_000
RECENT_BUCKETS = 180
LATENESS_DELAY_MS = 10_000
SESSION_GAP_MS = 1_800_000
OUTPUT_TOPIC = "visits-clean"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_messages")


def visit_decode_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed visit events for every decodable record, in one batch plan."""
    decoded = visits_with_status(records(spark, data_dir))
    return decoded.where(~F.col("is_malformed")).drop("is_malformed")


def visit_decode_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the visit topic from its earliest record, write the undecodable records' partition
    and offset to ``quarantine/`` under ``out_dir`` (default: a new work-folder run) and return
    the typed visit events.  The same decoding runs unchanged on a stream of the topic."""
    out = out_dir or run_dir(spark, "visit-events")
    status = visits_with_status(records(spark, data_dir))
    status.where(F.col("is_malformed")).select("kafka_partition", "kafka_offset").write.parquet(f"{out}/quarantine")
    return status.where(~F.col("is_malformed")).drop("is_malformed")


def visit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that cannot be decoded, with their partition and offset."""
    r = records(spark, data_dir)
    bad = visits_with_status(r).where(F.col("is_malformed")).select("kafka_partition", "kafka_offset")
    return bad


def visit_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """hotel, nights and channel from bare-number or JSON payloads, one row per visit."""
    v = visits(records(spark, data_dir), keep=("kafka_partition", "kafka_offset"))
    hotel, nights, channel = payload_fields(F.col("payload"))
    return v.select("kafka_partition", "kafka_offset", "user", hotel.alias("hotel"),
                    nights.alias("nights"), channel.alias("channel"))


def visit_distinct_hotels_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sorted set and count of distinct payloads per user and 20 s window, in one batch.

    Repeated (user, window, payload) rows collapse map-side first, so a hot user's window
    shuffles one row per distinct payload and task.
    """
    v = visits(records(spark, data_dir))
    distinct = tumbling_agg(v, "broker_ts", BUCKET_MS, ["user", "payload"], [F.count(F.lit(1)).alias("_n")])
    sets = distinct.groupBy("user", "window_start", "window_end").agg(
        F.array_sort(F.collect_list("payload")).alias("items"))
    return sets.select("user", "window_start", "window_end",
                       F.size("items").cast("bigint").alias("n_items"), "items")


def visit_distinct_hotels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact sorted set and count of distinct payloads per user and 20 s event-time window, from
    the visit topic read as a stream.  Each micro-batch stores the sets of its own visits, and
    reading the table unites them, so late visits count like any other."""
    out = out_dir or run_dir(spark, "visit-sets")
    v = visits(stream_table(spark, data_dir, "visit_messages"))
    table = PartsTable(f"{out}/table", "user STRING, window_start TIMESTAMP, window_end TIMESTAMP, items ARRAY<STRING>",
                       merged_by(["user", "window_start", "window_end"],
                                 {"items": lambda c: F.array_distinct(F.flatten(F.collect_list(c)))}))
    sets = [F.collect_set("payload").alias("items")]
    run_until_done(merge_into(v, lambda rows: tumbling_agg(rows, "broker_ts", BUCKET_MS, ["user"], sets), table,
                              f"{out}/checkpoint", available_now=True))
    return table.read(spark).select("user", "window_start", "window_end", F.size("items").cast("bigint").alias("n_items"),
                    F.array_sort("items").alias("items"))


SKETCH_SCHEMA = "user STRING, bucket_start TIMESTAMP, sketch BINARY"


def visit_sketch_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sketch table computed in one batch plan: user, bucket_start, sketch, est."""
    return bucket_sketches(visits(records(spark, data_dir)), ["user"], "payload", "broker_ts", BUCKET_MS)


def sketch_table(path: str) -> PartsTable:
    """The table of sketches per user and bucket, stored by hash bucket of the user."""
    return PartsTable(path, SKETCH_SCHEMA, merged_by(["user", "bucket_start"], {"sketch": lambda c: F.hll_union_agg(c, True)}),
                      bucket="user")


def write_sketch_table(spark: SparkSession, data_dir: str, out_dir: str) -> PartsTable:
    """Stream the visit topic into the sketch table and return it.

    Each micro-batch stores sketches of its own visits; reading merges them, which is exact, so late
    visits count like any other.  Restarting with the same ``out_dir`` resumes from the checkpoint.
    """
    table = sketch_table(f"{out_dir}/sketches")
    v = visits(stream_table(spark, data_dir, "visit_messages"))
    run_until_done(merge_into(v, lambda rows: bucket_sketch_agg(rows, ["user"], "payload", "broker_ts", BUCKET_MS),
                              table, f"{out_dir}/checkpoint", available_now=True))
    return table


def visit_sketch_buckets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One HLL sketch of visited payloads per user and 20 s bucket, written by the streaming job
    and read back with its estimate."""
    out = out_dir or run_dir(spark, "visit-sketches")
    return with_estimate(write_sketch_table(spark, data_dir, out).read(spark))


def recent_distinct(sketches: DataFrame) -> DataFrame:
    """Per user: merge of the stored sketches in the 180 slots ending at the user's last bucket."""
    return last_n_buckets(sketches, "user", RECENT_BUCKETS, BUCKET_MS)


def visit_recent_distinct(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate distinct payloads per user over the 180 twenty-second bucket slots ending at
    the user's latest bucket, merged from the stored per-bucket sketches on every call."""
    return recent_distinct(visit_sketch_buckets(spark, data_dir, out_dir))


def visit_recent_distinct_for_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same estimate for each request of the ``user_lookups`` table; 0 for users without visits.

    Only the stored buckets of requested users are opened and merged.
    """
    table = write_sketch_table(spark, data_dir, out_dir or run_dir(spark, "visit-sketches"))
    requests = read_table(spark, data_dir, "user_lookups").select("request_id", "user_id")
    return lookup_recent(spark, table, requests)


def lookup_recent(spark: SparkSession, table: PartsTable, requests: DataFrame) -> DataFrame:
    """request_id, user_id and approx_distinct for each request, from the stored sketches."""
    users = requests.where("user_id IS NOT NULL").select(F.col("user_id").alias("user")).distinct()
    stored = table.rows(spark, values=users).join(maybe_broadcast(users), "user", "left_semi")
    # The union over the last slots merges the parts of a bucket too.
    found = recent_distinct(stored).select(F.col("user").alias("user_id"), "approx_distinct")
    return lookup_keys(found, "user_id", requests)


def visit_hot_hotels_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most visited payloads per 600 s event-time window sliding every 5 s."""
    v = visits(records(spark, data_dir))
    return top_items(v, "broker_ts", "payload", 600_000, 5_000, 3)


def dedup_records(df: DataFrame) -> DataFrame:
    """Each topic record once: copies share topic, partition and offset.  On a stream the seen
    record ids live in the state store, so a copy arriving much later is still dropped."""
    return df.dropDuplicates(RECORD_ID)


def visit_dedup_redeliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the visit topic, drop redelivered copies, append the clean records to a table
    (exactly once across restarts with the same ``out_dir``); returns the table."""
    out = out_dir or run_dir(spark, "visit-dedup")
    clean = dedup_records(stream_table(spark, data_dir, "visit_messages"))
    run_until_done(append_files(clean, f"{out}/records", f"{out}/checkpoint", available_now=True))
    return spark.read.schema(read_table(spark, data_dir, "visit_messages").schema).parquet(f"{out}/records")


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits split into sessions, with more than 30 minutes between them.  Redelivered
    records count once."""
    v = visits(dedup_records(records(spark, data_dir)))
    found = sessions(v, "user", "broker_ts", "payload", SESSION_GAP_MS)
    return found.withColumnsRenamed({"n_rows": "n_visits", "n_items": "n_payloads"})


def hotel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hotel, the five other hotels that most of its visitors also visited."""
    v = visits(records(spark, data_dir), keep=()).distinct()
    hotel, _, _ = payload_fields(F.col("payload"))
    return companions(v.select("user", hotel.alias("hotel")), "user", "hotel", 5)


def visit_lateness_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: distinct records, and how many would be late for 20 s windows under
    a 10 s watermark advanced in offset order within the partition."""
    r = (records(spark, data_dir).select("kafka_partition", "kafka_offset", epoch_ms("broker_ts").alias("event_ms"))
         .dropDuplicates(["kafka_partition", "kafka_offset"]))
    marked = with_watermark_before(r, "event_ms", ["kafka_offset"], LATENESS_DELAY_MS, groups=["kafka_partition"])
    end_ms = F.col("event_ms") - F.pmod("event_ms", F.lit(BUCKET_MS)) + F.lit(BUCKET_MS)
    return marked.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_late(end_ms, F.col("watermark"))).alias("n_late"))


def topic_events(messages: DataFrame) -> DataFrame:
    """Decoded visits as output-topic records: 8-byte event-time key, ``user_payload`` value."""
    v = visits(messages).select(epoch_ms("broker_ts").alias("event_ms"), F.concat_ws("_", "user", "payload").alias("value"))
    return to_topic_records(v, "value", OUTPUT_TOPIC, key_ms="event_ms")


def visit_events_to_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the decoded visits into a table with the output topic's record layout (exactly once
    across restarts with the same ``out_dir``); returns the table."""
    out = out_dir or run_dir(spark, "visit-topic")
    events = topic_events(stream_table(spark, data_dir, "visit_messages"))
    run_until_done(append_files(events, f"{out}/records", f"{out}/checkpoint", available_now=True))
    return spark.read.schema(events.schema).parquet(f"{out}/records")


def visit_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per hotel over the whole visit table."""
    v = visits(records(spark, data_dir), keep=())
    hotel, _, _ = payload_fields(F.col("payload"))
    with_hotel = v.select("user", hotel.alias("hotel")).where(F.col("hotel").isNotNull())
    return distinct_estimate(with_hotel, ["hotel"], "user", "approx_users")
