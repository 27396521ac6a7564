"""Physical plans of the named queries: built-in expressions only (no Python
evaluation), no cross joins, and the ETL fails before writing when an input
is missing."""

from __future__ import annotations

import pytest

from souk.plans import etl, jobs
from tests.plans import plan_text

LAZY_QUERIES = [
    "clean_vendors", "clean_products", "clean_customers", "clean_orders", "clean_payments", "cleaning_audit",
    "kpi_counts", "top_vendor_names_by_revenue", "daily_order_volume", "payment_status_counts", "category_counts",
    "vendor_directory", "resolve_vendor", "recent_orders", "order_details", "orders_with_vendor",
    "negative_amount_orders", "orders_without_vendor", "duplicate_order_ids", "payments_without_order",
    "amount_outliers", "quality_report", "top_vendors_by_revenue", "products_per_category", "monthly_sales",
    "avg_order_value_by_vendor", "payment_status_share", "orders_per_category", "constraint_violations",
    "foreign_key_violations", "assign_order_ids", "encode_order_events", "events_to_orders",
    "rejected_order_events", "payment_method_share", "monthly_vendor_revenue",
    "clean_order_items", "customer_retention", "vendor_payment_reconciliation", "bought_together", "restock_products", "late_event_share",
    "customer_value_scores", "recommend_products",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_and_no_cross_join(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_etl_fails_before_any_write_when_an_input_is_missing(spark, small, scratch):
    import os
    import shutil

    raw = f"{scratch}/raw"
    os.makedirs(raw)
    for t in ("vendors", "products", "customers", "orders"):
        shutil.copy(f"{small}/raw_{t}.parquet", f"{raw}/raw_{t}.parquet")
    with pytest.raises(etl.MissingInput):
        etl.run_etl(spark, raw, f"{scratch}/clean")
    assert not os.path.exists(f"{scratch}/clean")
