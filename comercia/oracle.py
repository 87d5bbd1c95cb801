"""Registry of reference SQL for the queries whose result plain SQL can state.

Each statement sits beside its job's code and runs in DuckDB over the data
folder's tables registered as views under their own names; it must return
exactly the rows the Spark job returns. The test suite compares the two.
"""

from __future__ import annotations

from comercia.plans import cube, customers, documents, graph, insights, loads, mart, nesting, recommend

ORACLE_SQL: dict[str, str] = {
    "sales_cube": cube.SALES_CUBE_SQL,
    "consolidate_customers": customers.CONSOLIDATE_CUSTOMERS_SQL,
    "build_sales_mart": mart.BUILD_SALES_MART_SQL,
    "customer_retention": insights.CUSTOMER_RETENTION_SQL,
    "stock_days_left": insights.STOCK_DAYS_LEFT_SQL,
    "product_affinity": insights.PRODUCT_AFFINITY_SQL,
    "sale_totals": nesting.SALE_TOTALS_SQL,
    "enrich_sales": nesting.ENRICH_SALES_SQL,
    "to_extended_date": nesting.TO_EXTENDED_DATE_SQL,
    "document_monthly_sales": documents.DOCUMENT_MONTHLY_SALES_SQL,
    "assign_dense_ids": documents.ASSIGN_DENSE_IDS_SQL,
    "last_seen_store_lookup": documents.LAST_SEEN_STORE_LOOKUP_SQL,
    "first_seen_customers": documents.FIRST_SEEN_CUSTOMERS_SQL,
    "purchase_graph": graph.PURCHASE_GRAPH_SQL,
    "customer_category_reach": graph.CUSTOMER_CATEGORY_REACH_SQL,
    "k_hop": graph.K_HOP_SQL,
    "recommend_products": recommend.RECOMMEND_PRODUCTS_SQL,
    "sales_by_time_range": loads.SALES_BY_TIME_RANGE_SQL,
}
