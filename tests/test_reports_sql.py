"""Each report and job equals its DuckDB statement over the same tables, as a multiset."""

import pytest

from martlake.plans import approx, files, gold, people, quality, reports, validation
from tests.frames import data_dir, diff, duck

QUERIES = {
    "silver_to_gold": gold.silver_to_gold,
    "sales_projection": gold.sales_projection,
    "select_fields": gold.select_fields,
    "join_orders": gold.join_orders,
    "join_products": gold.join_products,
    "join_customers": gold.join_customers,
    "join_payments": gold.join_payments,
    "revenue_by_category": gold.revenue_by_category,
    "payments_by_type": gold.payments_by_type,
    "late_deliveries_by_city": gold.late_deliveries_by_city,
    "row_count": gold.row_count,
    "row_width": gold.row_width,
    "mean_row_width": gold.mean_row_width,
    "size_estimate": gold.size_estimate,
    "gold_fanout_check": gold.gold_fanout_check,
    "gold_partitioned_write": gold.gold_partitioned_write,
    "repeat_customers": reports.repeat_customers,
    "customer_rfm": reports.customer_rfm,
    "monthly_cohort_retention": reports.monthly_cohort_retention,
    "category_co_purchase": reports.category_co_purchase,
    "installments_by_payment_type": reports.installments_by_payment_type,
    "daily_revenue_running_total": reports.daily_revenue_running_total,
    "approval_lag_percentiles": reports.approval_lag_percentiles,
    "seller_revenue_pareto": reports.seller_revenue_pareto,
    "city_revenue_rank": reports.city_revenue_rank,
    "delivery_estimate_gap_by_month": reports.delivery_estimate_gap_by_month,
    "order_totals": reports.order_totals,
    "payment_reconciliation": reports.payment_reconciliation,
    "monthly_revenue": reports.monthly_revenue,
    "order_status_counts": reports.order_status_counts,
    "delivery_time_by_state": reports.delivery_time_by_state,
    "seller_late_rate": reports.seller_late_rate,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "top_sellers_per_month": reports.top_sellers_per_month,
    "basket_size_distribution": reports.basket_size_distribution,
    "freight_share_by_category": reports.freight_share_by_category,
    "late_arrivals_report": reports.late_arrivals_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "column_profile": quality.column_profile,
    "canonical_city_names": quality.canonical_city_names,
    "canonical_categories": quality.canonical_categories,
    "dedupe_exact_rows": quality.dedupe_exact_rows,
    "parquet_scan": files.parquet_scan,
    "parquet_sink": files.parquet_sink,
    "reload_write": files.reload_write,
    "partitioned_scan": files.partitioned_scan,
    "catalog_scan": files.catalog_scan,
    "bronze_to_silver": files.bronze_to_silver,
    "purge_inactive_people": people.purge_inactive_people,
    "customer_move_history": people.customer_move_history,
    "silver_validation": validation.silver_validation,
    "gold_sql": reports.gold_sql,
    "clean_sales": gold.clean_sales,
    "seller_revenue_by_state": reports.seller_revenue_by_state,
    "payment_type_mix_by_month": reports.payment_type_mix_by_month,
}


def test_approximate_reports_within_bounds(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    exact = dict(
        con.execute(
            """WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1)
               SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), count(DISTINCT c.customer_unique_id)
               FROM o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1"""
        ).fetchall()
    )
    for row in approx.approx_distinct_customers_by_month(spark, folder).collect():
        true = exact[row["month"]]
        assert abs(row["approx_people"] - true) <= (0.05 if true >= 1000 else 0.10) * true

    top = approx.approx_top_products(spark, folder).collect()
    counts = dict(
        con.execute(
            "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    listed = {r["product_id"] for r in top}
    assert all(counts[p] >= c20 - 0.001 * n for p in listed)
    assert all(p in listed for p, c in counts.items() if c >= c20 + 0.001 * n)
    assert all(abs(r["approx_items"] - counts[r["product_id"]]) <= 0.001 * n for r in top)


def test_delivery_quantiles_within_rank_error(spark):
    import math

    folder = data_dir("sf0.01")
    con = duck(folder)
    days = {}
    for state, d in con.execute(
        """WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1)
           SELECT c.customer_state, date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0
           FROM o LEFT JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL"""
    ).fetchall():
        days.setdefault(state, []).append(d)
    for row in approx.approx_delivery_days_quantiles(spark, folder).collect():
        values = sorted(days[row["customer_state"]])
        assert row["n_delivered"] == len(values)
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            lo = values[max(0, math.ceil((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, math.ceil((q + 0.01) * len(values)) - 1)]
            assert lo - 1e-9 <= got <= hi + 1e-9
