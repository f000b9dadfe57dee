"""Member topic and department jobs: lookups, padded joins, changelogs, upserts, enrichment.

Member lines are ``id,name,dept_id``; departments are a small dimension that keeps arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.changelog import changelog_left_join
from eddy.operators.joins import all_pairs, cogroup_summary, enrich_with_list, maybe_broadcast, padded_join
from eddy.operators.parse import members, members_with_status
from eddy.operators.sessions import periods
from eddy.sources.tables import read_table

MEMBER_COLS = ["kafka_offset", "member_id", "name", "dept_id"]
LOOKUP_NAME = "lin"


def member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return members(read_table(spark, data_dir, "member_lines"))


def member_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lines with fewer than three fields."""
    s = members_with_status(read_table(spark, data_dir, "member_lines"))
    return s.where(F.col("is_malformed")).select("kafka_offset", "broker_ts")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def lookup_join(m: DataFrame, d: DataFrame) -> DataFrame:
    """Members named ``lin`` left-joined to every department row with their dept_id; the
    department table is broadcast when its size allows (batch or stream members)."""
    lin = m.where(F.col("name") == LOOKUP_NAME).select(*MEMBER_COLS)
    return lin.join(maybe_broadcast(d.select("dept_id", "dept_name")), "dept_id", "left").select(
        *MEMBER_COLS, "dept_name")


def member_dept_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled lookup join in one batch plan."""
    return lookup_join(member_rows(spark, data_dir), departments(spark, data_dir))


def member_dept_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the member topic, quarantine malformed lines, and left-join the ``lin`` members to
    the department table (a stream-static join); returns the joined rows written."""
    from eddy.session import run_dir
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import append_files, run_until_done

    out = out_dir or run_dir(spark, "member-lookup")
    status = members_with_status(stream_table(spark, data_dir, "member_lines"))
    run_until_done(append_files(status.where(F.col("is_malformed")).select("kafka_offset", "broker_ts"),
                                f"{out}/quarantine", f"{out}/checkpoint-quarantine", available_now=True))
    joined = lookup_join(status.where(~F.col("is_malformed")), departments(spark, data_dir))
    run_until_done(append_files(joined, f"{out}/joined", f"{out}/checkpoint", available_now=True))
    return spark.read.schema(
        "kafka_offset BIGINT, member_id STRING, name STRING, dept_id STRING, dept_name STRING").parquet(f"{out}/joined")


CHANGE_SCHEMA = ("kafka_offset BIGINT, member_id STRING, name STRING, dept_id STRING, dept_name STRING, "
                 "is_add BOOLEAN, change_ts TIMESTAMP")


def member_dept_changelog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete changelog derived in one batch plan from the arrival times."""
    m = member_rows(spark, data_dir).where(F.col("name") == LOOKUP_NAME)
    d = departments(spark, data_dir)
    log = changelog_left_join(m, d, "dept_id", "kafka_offset", "broker_ts", "arrival_ts",
                              MEMBER_COLS, ["dept_name"])
    return log.select(*MEMBER_COLS, "dept_name", "is_add", "change_ts")


def member_dept_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adds and withdrawals of the ``lin`` member/department left join, produced by a stream over
    both inputs with the join state kept in tables; returns every change written.  Restarting
    with the same ``out_dir`` resumes from its checkpoint and state."""
    from eddy.session import run_dir
    from eddy.sources.tables import stream_table
    from eddy.streaming.changelog import changelog_writer, read_changes, tag_sides
    from eddy.streaming.jobs import for_each_batch, run_until_done

    out = out_dir or run_dir(spark, "member-changelog")
    m = (members(stream_table(spark, data_dir, "member_lines")).where(F.col("name") == LOOKUP_NAME)
         .select(*MEMBER_COLS, "broker_ts"))
    d = stream_table(spark, data_dir, "departments").select("dept_id", "dept_name", "arrival_ts")
    tagged = tag_sides(m, d, "broker_ts", "arrival_ts", "change_ts")
    writer = changelog_writer("dept_id", "kafka_offset", "change_ts", MEMBER_COLS, ["dept_name"],
                              f"{out}/state", f"{out}/changes")
    run_until_done(for_each_batch(tagged, writer, f"{out}/checkpoint", available_now=True))
    return read_changes(spark, f"{out}/changes", CHANGE_SCHEMA).select(
        *MEMBER_COLS, "dept_name", "is_add", "change_ts")


def member_dept_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row paired with every department row of its dept_id."""
    m = member_rows(spark, data_dir).select(*MEMBER_COLS)
    d = departments(spark, data_dir).select("dept_id", "dept_name")
    return m.join(maybe_broadcast(d), "dept_id", "inner").select(*MEMBER_COLS, "dept_name")


def _padded(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    m = member_rows(spark, data_dir).select(*MEMBER_COLS)
    d = departments(spark, data_dir).select("dept_id", "dept_name")
    j = padded_join(m, d, "dept_id", how, ["kafka_offset", "member_id", "name"], ["dept_name"],
                    keep_null=["kafka_offset"])
    return j.select(*MEMBER_COLS, "dept_name")


def member_dept_left_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join; a member without a department gets the text ``null`` as dept_name."""
    return _padded(spark, data_dir, "left")


def member_dept_right_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join; a department without members gets ``null`` texts for the member fields."""
    return _padded(spark, data_dir, "right")


def member_dept_full_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full join; the missing side is padded with the text ``null``."""
    return _padded(spark, data_dir, "full")


def latest_members(m: DataFrame) -> DataFrame:
    """Per member_id, the name and dept_id of the row with the greatest kafka_offset.

    ``max`` of a struct led by the offset is a plain combinable aggregate: it runs map-side
    and in streaming state alike.
    """
    latest = F.max(F.struct("kafka_offset", "name", "dept_id")).alias("_l")
    return m.groupBy("member_id").agg(latest).select(
        "member_id", F.col("_l.name").alias("name"), F.col("_l.dept_id").alias("dept_id"),
        F.col("_l.kafka_offset").alias("kafka_offset"))


def member_dept_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods during which each member kept the same name and department."""
    found = periods(member_rows(spark, data_dir), "member_id", "kafka_offset", "broker_ts", ["name", "dept_id"])
    return found.withColumnsRenamed({"from_order": "from_offset", "n_rows": "n_lines"})


def dept_cogroup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dept_id on either side: member row count and sorted department names."""
    m = member_rows(spark, data_dir).select("dept_id")
    d = departments(spark, data_dir).select("dept_id", "dept_name")
    return cogroup_summary(m, d, "dept_id", "dept_name", "n_member_rows", "dept_names")


def dept_control_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a department row and a control row."""
    d = departments(spark, data_dir).select("dept_id", "dept_name", "arrival_ts")
    c = read_table(spark, data_dir, "control_values").select("ctrl_ts", "ctrl_value")
    return all_pairs(d, c)


def members_with_dept_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row with the sorted list of all department ids (repeats kept)."""
    m = member_rows(spark, data_dir).select("kafka_offset", "member_id", "dept_id")
    d = departments(spark, data_dir).select(F.col("dept_id").alias("_id"))
    return enrich_with_list(m, d, "_id", "all_dept_ids", sort_values=True)


def member_latest_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the member topic and upsert each member's latest row into a keyed table; returns
    the table's state.  Restarting with the same ``out_dir`` resumes from its checkpoint."""
    from eddy.session import run_dir
    from eddy.sources.keyed import PartsTable
    from eddy.sources.tables import stream_table
    from eddy.streaming.jobs import merge_into, run_until_done

    out = out_dir or run_dir(spark, "member-latest")
    table = PartsTable(f"{out}/table", "member_id STRING, name STRING, dept_id STRING, kafka_offset BIGINT", latest_members)
    run_until_done(merge_into(members(stream_table(spark, data_dir, "member_lines")), latest_members, table,
                              f"{out}/checkpoint", available_now=True))
    return table.read(spark)
