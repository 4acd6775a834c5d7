"""Tests for properties of executed query plans that scalability depends on."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tillcast import Measures, Tables
from tillcast.operators.calendar import store_days
from tillcast.operators.ledger import ledger
from tillcast.operators.occupancy import truncate_at_first_evening_zero
from tillcast.operators.readings import roll_up
from tillcast.plans.catalogue import QUERIES
from tillcast.settings import DEFAULTS

BROAD_QUERIES = [
    "daily_net_revenue",
    "projection_backtest",
    "store_pace_ranking",
    "occupancy_daily_peak",
    "pos_integrity_audit",
    "frequent_discount_names",
]


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, monkeypatch):
    """Disable size-based broadcast joins, lower the AQE size thresholds, and print plans without truncation."""
    monkeypatch.setattr("tillcast.session.MAX_BROADCAST_ROWS", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def get_file_scans(plan):
    """Return the plan's file scans as `(table, description)` tuples."""
    return [
        (match[1], match[0])
        for match in re.finditer(r"FileScan .*/(\w+)\.parquet.*", plan)
    ]


@pytest.mark.parametrize("name", BROAD_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, dirty_dir, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, dirty_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan
    )


def test_skewed_store_day_triggers_skew_join(spark, executed_plan):
    store_expr = "if(id % 9 = 0, id, 1) AS store_id"
    ts_expr = "TIMESTAMP_NTZ '2017-03-08 17:00:00' + INTERVAL 1 MILLISECOND * id AS ts"
    samples_df = spark.range(30_000, numPartitions=8).selectExpr(
        store_expr, ts_expr, "id AS open_tabs"
    )
    assert "SortMergeJoin(skew=true)" in executed_plan(
        truncate_at_first_evening_zero(samples_df)
    )


@pytest.mark.parametrize(
    "names",
    [
        ["avg_ticket", "month_total", "drinks"],
        ["after_avg", "revenue_avg", "food_kg_avg"],
    ],
)
def test_requests_scan_each_fact_table_once_for_current_or_historical_measures(
    dirty, executed_plan, names
):
    plan = executed_plan(Measures(names).at_requests(dirty, dirty["refresh_requests"]))
    assert set(
        Counter(
            table for table, _ in get_file_scans(plan) if table.startswith("pos_")
        ).values()
    ) == {1}


def test_measure_prunes_tables_and_columns_and_pushes_down_filters(
    dirty, executed_plan
):
    scans = dict(
        get_file_scans(
            executed_plan(
                Measures(["food_kg_avg"]).at_requests(dirty, dirty["refresh_requests"])
            )
        )
    )
    assert scans.keys() == {"pos_items", "refresh_requests", "holidays"}
    assert "line_total" not in scans["pos_items"]
    assert "EqualTo(group_id,12)" in scans["pos_items"]
    assert "GreaterThan(business_date,2017-01-02)" in scans["pos_items"]


def test_roll_up_aggregates_high_volume_store_day_to_one_entry_per_refresh(spark):
    opened_at = F.expr("TIMESTAMP_NTZ '2017-03-08' + INTERVAL 431 MILLISECONDS * id")
    bills_df = spark.range(200_000).selectExpr(
        "*", "id AS row_id", "1L AS store_id", "1 AS subtotal", "true AS cancelled"
    )
    entries_df = ledger(
        Tables(
            spark, frames={"pos_headers": bills_df.withColumn("opened_at", opened_at)}
        ),
        ["bills_before"],
    )
    rolled_up_df = roll_up(entries_df, DEFAULTS.refreshes)
    assert tuple(rolled_up_df.agg(F.count("*"), F.sum("bills_before")).first()) == (
        450,
        200_000,
    )
