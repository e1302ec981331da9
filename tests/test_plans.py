"""Test the physical plan properties that jobs depend on to scale to much larger datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_event_tables, collect_sorted_rows
from viewlake.events import ENGAGEMENT, SEARCH, TILE
from viewlake.operators.intervals import flag_events_in_window
from viewlake.plans.dashboard import queries as dashboard
from viewlake.plans.gold.star import write_star
from viewlake.plans.insights import queries as insights
from viewlake.plans.kpis import queries as kpis
from viewlake.plans.kpis.discovery import SURFACE_WINDOW, tiles_with_surface
from viewlake.plans.silver.attribution import attribute_full_rows, gather_evidence
from viewlake.plans.silver.parsing import parse
from viewlake.session import temporary_settings
from viewlake.sources.dataset import Dataset


@pytest.fixture
def final_plan(capsys, spark):
    def explain(df, mode: str = "simple") -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain(mode)
        plan = capsys.readouterr().out
        return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan

    return explain


@pytest.mark.parametrize(
    "query",
    [
        kpis.discovery_funnel,
        kpis.friction_adjusted_cvr,
        kpis.notification_to_play,
        kpis.play_source_mix,
        kpis.slot_quality,
        dashboard.dashboard_headline,
        insights.discovery_funnel_nearest,
        insights.friction_lead_correlation,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, final_plan, query
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|CartesianProduct|EvalPython",
            final_plan(query(spark, sample_dir)),
        )


def test_date_filter_pushdown_and_column_pruning_apply_to_both_scans(
    spark, sample_dir, final_plan
):
    scans = re.findall(
        "FileScan .*",
        final_plan(dashboard.dashboard_micro_by_surface(spark, sample_dir)),
    )
    assert len(scans) == 2
    for scan in scans:
        assert (
            "GreaterThanOrEqual(occurred_at" in scan and "LessThan(occurred_at" in scan
        )
        assert "event_id" not in scan


def test_skew_join_optimization_applies_when_joining_to_aggregate(spark, final_plan):
    skewed_df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) as user_id",
        "timestamp_seconds(0) as occurred_at",
        "md5(string(id)) as payload",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert "skew=true" in final_plan(
            flag_events_in_window(
                skewed_df, skewed_df, ["user_id"], SURFACE_WINDOW, "found"
            )
        )


def test_large_session_pairs_are_counted_without_row_explosion(spark):
    session_df = spark.range(100_000).selectExpr(
        "'s' session_id", "'u' user_id", "timestamp_millis(id) occurred_at"
    )
    joined_df = tiles_with_surface(
        session_df, session_df.withColumn("surface", F.lit("home"))
    )
    assert collect_sorted_rows(joined_df.agg(F.count("*"), F.sum("pairs"))) == [
        (100_000, 10_000_000_000)
    ]


def test_skewed_session_adds_no_scan_to_friction_adjusted_cvr(
    spark, awkward_dir, final_plan
):
    plan = final_plan(kpis.friction_adjusted_cvr(spark, awkward_dir))
    assert "ExistingRDD" in plan
    assert len(re.findall(f"FileScan .*{TILE.table}", plan)) == 1


def test_date_filter_prunes_fact_table_partitions(spark, store, final_plan):
    write_star(
        make_event_tables(spark, {SEARCH: [{}, {"occurred_at": at(days=1)}]}),
        store,
        ["fact_search"],
    )
    filtered_df = store.read("fact_search").filter("occurred_date = '2025-06-10'")
    assert re.search(
        r"PartitionFilters: \[[^]]*occurred_date#\d+ = 2025-06-10",
        final_plan(filtered_df),
    )


def test_bronze_rows_are_parsed_once(spark, sample_dir, final_plan):
    parsed_df = parse(
        Dataset(spark, sample_dir)["bronze_events"], [TILE, SEARCH], drop_late=True
    )
    plan = final_plan(parsed_df.filter("reason is null"))
    scanned_topics = re.findall(r"FileScan .*EqualTo\(src_topic,([\w.]+)\)", plan)
    assert (scanned_topics, plan.count("FileScan"), plan.count("from_json")) == (
        [TILE.topic, SEARCH.topic],
        2,
        2,
    )


def test_attribution_shuffles_client_json_once(spark, sample_dir, final_plan):
    tables = Dataset(spark, sample_dir)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(
            attribute_full_rows(tables[ENGAGEMENT.table], gather_evidence(tables)),
            "formatted",
        )
    assert len(re.findall(r"\) ShuffleQueryStage\nOutput .*extra#", plan)) == 1
