"""Physical plans: filters reach the scan, no Python per row, no Cartesian products."""

from __future__ import annotations

import pytest

from facetflow import jobs
from facetflow.plans import marts
from facetflow.plans.inputs import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkout_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(Inputs(spark, sf001).lines)
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(collection,checkout_success)" in pushed[: pushed.index("]")]
    assert "user_agent" not in plan and "referrer_url" not in plan


@pytest.mark.parametrize(
    "name",
    ["stg_sales_order", "stg_user", "stg_products", "order_summary", "duplicate_event_ids", "multi_email_users",
     "revenue_by_alloy", "top_products_per_country", "checkout_parse_failures", "late_event_lag",
     "buyer_cohort_retention", "product_view_conversion", "session_cart_abandonment", "customer_lifetime_value"],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_rates_are_broadcast_after_a_size_check(spark, sf001):
    plan = plan_text(Inputs(spark, sf001).sales)
    assert "BroadcastExchange" in plan


def test_marts_aggregate_before_joining_users(spark, sf001):
    w = Inputs(spark, sf001)
    plan = plan_text(marts.mart_daily_revenue(w.fact, w.dim_date, w.users))
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_stone_and_alloy_labels_share_one_scan_of_the_option_arrays(spark, sf001):
    fact = Inputs(spark, sf001).fact
    fact.collect()
    plan = plan_text(fact)
    final = plan[plan.index("isFinalPlan=true"):] if "isFinalPlan=true" in plan else plan
    final = final[: final.index("+- == Initial Plan ==")] if "+- == Initial Plan ==" in final else final
    assert "ReusedExchange" in final
    assert final.count("tracking_events.parquet") == 2  # checkout lines, and option labels once
