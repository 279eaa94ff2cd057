"""Tests for the physical plan properties that determine performance at scale."""

import json
import os
import re
import subprocess
import sys

import pytest

from tests.comparison import physical_plan
from tickloom.cli import find_jobs
from tickloom.market import FEEDS
from tickloom.plans.upkeep.compaction import deduplicate_quotes
from tickloom.sources.tables import scan_table

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, sample_data, settings):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.maxMetadataStringLength", "2000")
    return lambda job_name: physical_plan(
        JOBS[job_name](spark, str(sample_data / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("classify_responses", 1, 0),
        ("stage_gold_ticks", 1, 0),
        ("check_not_null_ticks", 2, 0),
        ("day_part_calendar", 1, 0),
        ("payload_schema_drift", 1, 1),
        ("karat_price_list", 1, 1),
        ("day_part_summary", 2, 1),
        ("daily_quality_summary", 2, 2),
        ("series_change_cards", 2, 2),
        ("daily_card_history", 1, 2),
        ("price_candles", 1, 2),
        ("trend_streaks", 1, 2),
        ("bitcoin_gold_correlation", 2, 2),
        ("approx_distinct_quotes", 1, 2),
        ("frozen_quote_runs", 1, 3),
        ("price_move_alerts", 1, 6),
        ("max_drawdown", 1, 5),
        ("time_weighted_daily_price", 1, 5),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), len(re.findall(r"[-:] Exchange ", plan))) == (
        scans,
        shuffles,
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(price,0.0)" in plan_of("check_non_negative_gold")
    assert "struct<timestamp:bigint,symbol:string,price:double>" in plan_of(
        "series_change_cards"
    )
    assert "EqualTo(feed,gold)" in plan_of("monthly_quota_usage")


def test_response_body_is_parsed_once(plan_of):
    assert plan_of("payload_schema_drift").count("from_json") == 1
    assert plan_of("load_dry_run").count("from_json") == len(FEEDS)


def test_compaction_deduplicates_quotes_before_shuffle(spark, sample_data):
    deduplicated_df = deduplicate_quotes(
        scan_table(spark, str(sample_data / "sf0.001"), "raw_gold")
    )
    assert re.search(r"WindowGroupLimit .* 1, Partial", physical_plan(deduplicated_df))


def test_top_movers_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_daily_movers"))


@pytest.fixture
def events_of(request, sample_data, tmp_path):
    """Return a function that runs a job with auto-broadcast disabled and parses its Spark event log.

    The log also captures the queries that run before the final plan.
    """

    def run_job(job_name):
        spark_conf = {
            "spark.master": "local[2]",
            "spark.checkpoint.dir": tmp_path / "shared",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": tmp_path,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.shuffle.partitions": 2,
        }
        options = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
        environment = os.environ | {"PYSPARK_SUBMIT_ARGS": f"{options} pyspark-shell"}
        command = [
            sys.executable,
            "-m",
            "tickloom",
            job_name,
            str(sample_data / "sf0.001"),
        ]
        subprocess.run(
            command,
            env=environment,
            cwd=request.config.rootpath,
            check=True,
            capture_output=True,
        )
        return list(
            map(json.loads, next(tmp_path.glob("local-*")).read_text().splitlines())
        )

    return run_job


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("consensus_outliers", 2),
        ("relayed_feed_groups", 2),
        ("build_and_export_prices", 3),
    ],
)
def test_raw_gold_scan_count_is_within_limit(events_of, name, most):
    def get_scan_accumulator_ids(node):
        is_gold_scan = (
            node["nodeName"].startswith("Scan") and "raw_gold" in node["simpleString"]
        )
        ids = {
            metric["accumulatorId"]
            for metric in node["metrics"]
            if is_gold_scan and metric["name"] == "number of output rows"
        }
        return ids.union(*map(get_scan_accumulator_ids, node["children"]))

    events = events_of(name)
    accumulator_ids = set().union(
        *(
            get_scan_accumulator_ids(event["sparkPlanInfo"])
            for event in events
            if "sparkPlanInfo" in event
        )
    )
    stages = (
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    )
    assert (
        1
        <= sum(
            accumulator["ID"] in accumulator_ids
            for stage in stages
            for accumulator in stage["Accumulables"]
        )
        <= most
    )


def test_load_time_filter_is_pushed_down_through_salted_join(events_of):
    plans = "".join(
        event.get("physicalPlanDescription", "")
        for event in events_of("learn_quote_anomalies")
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(create_at_bi", plans)
