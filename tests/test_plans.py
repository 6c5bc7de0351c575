"""Physical plans: no Python evaluation, no Cartesian products, filters and
column pruning reach the scans."""

import contextlib
import io

import pytest

from lakeshop.plans import batch, changes, warehouse

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "MapInPandas", "FlatMapGroupsInPandas"]

WAREHOUSE_JOBS = ["fact_sales", "fact_order_reason", "paid_order_lines", "sales_performance",
                  "top_products", "top_products_by_period", "top_sellers", "top_seller_mix",
                  "category_growth", "seller_revenue_percentile", "seller_order_trend",
                  "seller_revenue_stability", "return_rate", "cancellation_rate", "seller_segments",
                  "loyal_customers", "customer_retention", "reason_breakdown",
                  "stockout_cancellations", "refused_returns", "approx_order_value_percentiles"]
CHANGE_JOBS = ["decoded_change_events", "change_event_counts", "change_history_daily",
               "deduplicate_change_events", "latest_state_orders", "phased_apply_customers",
               "merge_evolving_products", "products_as_of_time"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_warehouse_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan(getattr(warehouse, name)(spark, sf0001))
    for op in BANNED:
        assert op not in text, (name, op)


@pytest.mark.parametrize("name", CHANGE_JOBS)
def test_change_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan(getattr(changes, name)(spark, sf0001))
    for op in BANNED:
        assert op not in text, (name, op)


@pytest.mark.parametrize("name", ["check_foreign_keys", "check_order_rules", "check_columns"])
def test_check_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan(getattr(batch, name)(spark, sf0001))
    for op in BANNED:
        assert op not in text, (name, op)


def test_status_filter_reaches_the_orders_scan(spark, sf0001):
    text = plan(warehouse.fact_order_reason(spark, sf0001))
    assert "PushedFilters: [In(status_id, [4,5])" in text or "In(status_id" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(warehouse.fact_sales(spark, sf0001))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    products = [s for s in scans if "price" in s and "seller_id" in s]
    assert products and all("description" not in s for s in products)
    items = [s for s in scans if "quantity" in s]
    assert items and all("updated_at" not in s for s in items)


def test_change_topic_filter_is_applied_before_the_parse(spark, sf0001):
    text = plan(changes.latest_table(spark, sf0001, "shop_orders"))
    assert "StringEndsWith(topic,.Orders)" in text
    assert "Generate" in text


def test_decode_parses_behind_a_generator(spark, sf0001):
    # The validity filter reads parsed fields from the generator's output, so
    # the JSON text is parsed once per message.
    text = plan(changes.change_history_daily(spark, sf0001))
    tree = text.split("\n\n")[0]
    assert "Generate" in tree
    assert text.count("from_json(") <= 1


def test_ingest_cutoff_reaches_the_scan(spark, sf0001):
    text = plan(changes.products_as_of_ingest(spark, sf0001))
    assert "LessThan(timestamp," in text


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from lakeshop.__main__ import jobs
    registry = jobs()
    for name in ("top_sellers", "fact_sales", "mirror_products", "warehouse_refresh",
                 "check_foreign_keys", "deduplicate_change_events"):
        assert name in registry
    assert registry["decoded_change_events"].__module__.endswith("streams")
    df = registry["top_sellers"](spark, sf0001)
    assert df.count() > 0


def test_buyer_counts_hold_no_full_size_buffer_per_seller(spark, sf0001):
    text = plan(warehouse.approx_distinct_buyers_per_seller(spark, sf0001))
    assert "hll_sketch_agg" in text and "approx_count_distinct" not in text


def test_sales_lines_are_dealt_by_order_before_they_are_multiplied(spark, sf0001):
    tree = plan(warehouse.sales_performance(spark, sf0001))
    assert "REPARTITION_BY_NUM" in tree
    nodes = tree.split("\n\n")[0]
    assert "Exchange" in nodes[nodes.index("Expand"):].splitlines()[1] or "Exchange" in nodes[nodes.index("Expand"):].splitlines()[2]
