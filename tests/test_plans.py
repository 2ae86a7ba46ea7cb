"""Physical plans: work stays in the JVM, filters and column selections reach the scan,
and rankings are planned as a top-k rather than a full sort."""

import pytest

from tests.conftest import tables
from tributary.plans import activity, broker, investments, lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")

BATCH_QUERIES = [
    investments.period_mean_investment,
    investments.top_municipality,
    investments.bottom_municipalities,
    investments.municipality_totals,
    investments.yearly_top_municipality,
    investments.state_investment_totals,
    investments.approx_investment_quantiles,
    lines.line_tokens,
    lines.numeric_tokens,
    lines.top_tokens,
    lines.approx_heavy_tokens,
    lines.club_window_counts,
    lines.info_window_total,
    lines.number_window_mean,
    activity.activity_counts_by_user,
    activity.activity_window_counts,
    activity.accelerometer_window_mean,
    activity.arrival_lag_quantiles,
    broker.flatten_measure_messages,
    broker.measure_window_mean,
    broker.topic_window_counts,
    broker.post_word_counts,
    broker.partition_offset_ranges,
    broker.publish_measure_messages,
    broker.generate_measure_messages,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, tables("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_period_filter_and_columns_reach_the_scan(spark):
    plan = _plan(investments.period_mean_investment(spark, tables("sf0.001")))
    assert "PushedFilters: [In(ano, [2010,2011])]" in plan
    assert "ReadSchema: struct<ano:string,valor:double>" in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("query", [investments.top_municipality, investments.bottom_municipalities, lines.top_tokens])
def test_rankings_are_top_k(spark, query):
    plan = _plan(query(spark, tables("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


def test_activity_filter_reads_only_its_columns(spark):
    readings = spark.read.parquet(tables("sf0.001") + "/activity_readings.parquet")
    plan = _plan(activity.select_activity(readings))
    assert "PushedFilters: [IsNotNull(User), EqualTo(User,a), In(gt, [stand,walk])]" in plan
    assert "ReadSchema: struct<Arrival_Time:bigint,Model:string,User:string,gt:string>" in plan


def test_grouped_totals_aggregate_before_the_shuffle(spark):
    plan = _plan(investments.municipality_totals(spark, tables("sf0.001")))
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "partial_sum" in before_exchange and "partial_count" in before_exchange


@pytest.mark.parametrize("query", [broker.post_word_counts, broker.topic_window_counts])
def test_payloads_are_not_sorted(spark, query):
    plan = _plan(query(spark, tables("sf0.001")))
    assert "SortAggregate" not in plan and "Sort [" not in plan


def test_window_counts_aggregate_panes_before_spreading(spark):
    plan = _plan(lines.club_window_counts(spark, tables("sf0.001")))
    # The pane aggregate (partial and final) comes before the generator that
    # copies pane counts into their windows.
    generate = plan.index("Generate")
    assert plan.count("HashAggregate") >= 4
    assert "partial_count" in plan[generate:]
