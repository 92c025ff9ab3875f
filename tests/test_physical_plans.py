"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from eventlens.plans import get_query_functions
from eventlens.plans.logins.anomalies import login_anomaly_scores
from eventlens.plans.logins.patterns import failure_pairs
from eventlens.plans.orders.status import creates_with_pay
from eventlens.sources.logs import LOGINS, ORDERS


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(name):
        get_query_functions()[name](spark, shop_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("page_views", 1),
        ("item_view_counts", 1),
        ("hot_items", 2),
        ("marketing_by_channel", 2),
        ("unmatched_payments", 1),
        ("click_fraud_warnings_per_user", 1),
        ("order_payment_status", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Expand", plan)


def test_ranking_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hot_items")
    assert "EqualTo(behavior,pv)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )


@pytest.mark.parametrize("name", ["hot_items", "click_fraud_warnings_per_user"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    ("analysis", "log", "passes"),
    [
        (failure_pairs, LOGINS, 2),
        (creates_with_pay, ORDERS, 2),
        (login_anomaly_scores, LOGINS, 3),
    ],
)
def test_number_of_input_passes_with_hot_key(spark, awkward_dir, analysis, log, passes):
    df = log.load(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    analysis(df.mapInArrow(count_rows_read, df.schema)).collect()
    assert rows_read.value == passes * df.count()
