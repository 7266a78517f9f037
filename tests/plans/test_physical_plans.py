"""Test the physical plan properties that jobs need to scale to large logs."""

import re

import pytest

from learnflow.catalog import discover_jobs
from learnflow.operators.offsets import filter_unread
from learnflow.sources.tables import read_table
from tests.comparing import get_physical_plan


@pytest.fixture
def plan(spark, odd_dir):
    return lambda job_name: get_physical_plan(discover_jobs()[job_name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "view_geolocation",
        "funnel_jump_rates",
        "funnel_by_segment",
        "ordered_user_funnel",
        "entry_page_outcomes",
        "arrival_lateness",
        "consumer_lag",
        "offset_gaps",
        "point_mastery_distribution",
        "question_statistics",
        "video_peak_concurrency",
    ],
)
def test_plan_avoids_cross_joins_single_partition_shuffles_and_python_udfs(plan, name):
    assert not re.findall("Cartesian|NestedLoop|SinglePartition|EvalPython", plan(name))


def test_page_json_is_parsed_once_with_unused_fields_pruned(plan):
    physical_plan = plan("province_counts")
    assert physical_plan.count("from_json(") == 1
    assert "page_id" not in physical_plan
    assert "ReadSchema: struct<msg_value:string>" in physical_plan


def test_offset_reports_prune_msg_value_column(plan):
    assert "msg_value" not in plan("consumer_lag") + plan("offset_gaps")


def test_leaderboard_applies_group_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit .* 10, Partial", plan("course_leaderboard"))


def test_offset_filter_is_pushed_down_to_parquet_scan(spark, odd_dir):
    unread_df = filter_unread(read_table(spark, odd_dir, "qz_log"), {0: 70, 1: 50})
    assert "GreaterThanOrEqual(msg_offset,50)" in get_physical_plan(unread_df)
