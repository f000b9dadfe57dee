"""Physical plans stay in the JVM, push filters into the scan and read only needed columns."""

from __future__ import annotations

import os
import re

import pytest

from eddy.plans import books, edits, keyed, members, metrics, purchases, text, titles, visits

BATCH_JOBS = [
    titles.title_slide_counts, titles.hot_titles_top3_batch, titles.title_distinct_approx_hourly,
    titles.titles_control_total, visits.visit_payload_fields,
    visits.visit_decode_events_batch, visits.visit_hot_hotels_top3, visits.visit_lateness_by_partition, visits.visit_events_to_topic,
    visits.visit_distinct_users_approx, edits.edit_even_diff_2s, edits.editor_hourly_top3,
    members.member_dept_inner, members.member_dept_full_padded, members.member_dept_changelog_batch,
    members.dept_cogroup_summary, members.members_with_dept_ids, purchases.purchase_top3,
    purchases.purchase_group_top_n, purchases.club_goals_ranked, text.word_count_without_stopwords,
    text.line_stopword_hits, text.line_token_stats, metrics.metric_minute_avg, keyed.keyed_lateness_audit,
    keyed.keyed_slide_max_cutoff, keyed.keyed_slide_sum, books.author_stock_value,
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_dir, job):
    plan = plan_text(job(spark, data_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_filters_reach_the_scan(spark, data_dir):
    plan = plan_text(books.book_scan_filtered(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(qty,0\)", plan)
    ranges = plan_text(books.book_scan_ranges(spark, data_dir))
    assert "PushedFilters" in ranges and ranges.count("FileScan") == 1


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(edits.edit_even_diff_2s(spark, data_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["byte_diff", "edit_ts"]


@pytest.mark.parametrize("job", [metrics.metric_minute_min, metrics.metric_minute_max, metrics.metric_minute_avg], ids=lambda j: j.__name__)
def test_filters_do_not_parse_metric_lines(spark, data_dir, job):
    filters = re.findall(r"Filter (.*)", plan_text(job(spark, data_dir)))
    assert filters and not [f for f in filters if "split(" in f]
