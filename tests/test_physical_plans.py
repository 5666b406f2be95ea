"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from streamlens import catalog
from streamlens.operators.joins import with_group_aggregates
from streamlens.operators.ordering import with_next_row
from streamlens.session import scoped_settings

QUERIES = catalog.discover_queries()


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("access_log_table", 0),
        ("log_event_time", 0),
        ("token_event_table", 0),
        ("adjacent_sequence", 1),
        ("adjacent_sequence_keyed", 1),
        ("arrival_log_time_reconciliation", 1),
        ("download_window_totals", 2),
        ("edit_revert_pairs", 2),
        ("failure_incidents", 2),
        ("failure_rate_spikes", 2),
        ("failure_rate_alarms", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    shuffle_exchanges = re.findall(
        "Exchange (?:hashpartitioning|shufflepartitionidpassthrough)", plan
    )
    assert plan.count("Exchange") == len(shuffle_exchanges) == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_next_row_evaluates_sort_key_at_most_twice_and_other_columns_once(spark):
    eval_counts = {
        name: spark.sparkContext.accumulator(0) for name in ("place", "value")
    }

    def make_instrumented_column(name):
        accumulator = eval_counts[name]
        return F.udf(lambda x: accumulator.add(1) or x, "bigint")("id").alias(name)

    df = spark.range(5_000).select(*map(make_instrumented_column, eval_counts))
    assert len(with_next_row(df, ["place"]).collect()) == 5_000
    assert (
        eval_counts["value"].value == 5_000 and eval_counts["place"].value <= 2 * 5_000
    )


def test_filters_on_parsed_columns_do_not_reparse(plan_of):
    plan = plan_of("approx_shipping_lag_quantiles")
    assert plan.count("[+-]?[0-9]+") == plan.count("GMT|UTC") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<arrival_ts:timestamp,raw_line:string>" in plan_of(
        "failure_incidents"
    )
    assert "EqualTo(topic,access)" in plan_of("topic_resume_from_commits")
    assert "edit_summary" not in plan_of("top_editors_hourly")


def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of):
    for name in ("top_editors_hourly", "top_failing_packages_hourly"):
        assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def test_group_aggregate_join_splits_skewed_partition(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id < 90000, 0, id) AS group"
    )
    with scoped_settings(spark, skew_join_settings):
        result_df = with_group_aggregates(df, ["group"], F.count("*").alias("size"))
        assert {row.size for row in result_df.collect()} == {1, 90_000}
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out
