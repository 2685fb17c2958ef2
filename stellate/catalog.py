"""Every job of the warehouse by name, with the reference SQL of those that have one.

A job takes ``(spark, folder)``: the session and the folder holding the
input tables as ``<name>.parquet``. It writes its tables under the
warehouse root (see ``stellate.session``) and returns its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import analysis, checks, exports, increments, marts, messages, reports, star, stream, warehouse

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "dim_customer": star.dim_customer,
    "dim_seller": star.dim_seller,
    "dim_product": star.dim_product,
    "dim_store": star.dim_store,
    "dim_supplier": star.dim_supplier,
    "dim_product_catalog": star.dim_product_catalog,
    "dim_date": star.dim_date,
    "dim_sparse_keys": star.dim_sparse_keys,
    "name_collision_report": star.name_collision_report,
    "fact_join": star.fact_join,
    "fact_lookup": star.fact_lookup,
    "fact_lookup_exact": star.fact_lookup_exact,
    "join_fanout_report": star.join_fanout_report,
    "fact_profile_compare": star.fact_profile_compare,
    "fact_enrich": marts.fact_enrich,
    "mart_product": marts.mart_product,
    "mart_customer": marts.mart_customer,
    "mart_time": marts.mart_time,
    "mart_store": marts.mart_store,
    "mart_supplier": marts.mart_supplier,
    "mart_quality": marts.mart_quality,
    "mart_reconcile": marts.mart_reconcile,
    "conform_mart_types": marts.conform_mart_types,
    "mart_write_sorted": marts.mart_write_sorted,
    "mart_build_batch": marts.mart_build_batch,
    "monthly_revenue_staging": warehouse.monthly_revenue_staging,
    "mart_product_staging": warehouse.mart_product_staging,
    "mart_customer_staging": warehouse.mart_customer_staging,
    "mart_store_staging": warehouse.mart_store_staging,
    "mart_supplier_staging": warehouse.mart_supplier_staging,
    "mart_quality_staging": warehouse.mart_quality_staging,
    "star_build_batch": warehouse.star_build_batch,
    "star_and_marts_batch": warehouse.star_and_marts_batch,
    "star_key_check": checks.star_key_check,
    "unique_email_check": checks.unique_email_check,
    "foreign_key_check": checks.foreign_key_check,
    "staging_id_check": checks.staging_id_check,
    "table_row_counts": checks.table_row_counts,
    "preview_first_rows": checks.preview_first_rows,
    "json_encode": messages.json_encode,
    "json_decode": messages.json_decode,
    "csv_scan_text": exports.csv_scan_text,
    "csv_load": exports.csv_load,
    "coerce_types_report": exports.coerce_types_report,
    "csv_header_check": exports.csv_header_check,
    "staging_renumber": exports.staging_renumber,
    "csv_to_messages": exports.csv_to_messages,
    "star_build_sql": exports.star_build_sql,
    "stream_decode": stream.stream_decode,
    "stream_dim_customer": stream.stream_dim_customer,
    "stream_dim_seller": stream.stream_dim_seller,
    "stream_dim_product": stream.stream_dim_product,
    "stream_dim_store": stream.stream_dim_store,
    "stream_dim_supplier": stream.stream_dim_supplier,
    "stream_raw_fact": stream.stream_raw_fact,
    "stream_unique_guard": stream.stream_unique_guard,
    "stream_star_fanout": stream.stream_star_fanout,
    "stream_restart_resume": stream.stream_restart_resume,
    "customer_master": reports.customer_master,
    "product_price_history": reports.product_price_history,
    "revenue_trend": reports.revenue_trend,
    "stream_build_exports": stream.stream_build_exports,
    "star_add_exports": increments.star_add_exports,
    "dim_overwrite_table": increments.dim_overwrite_table,
    "mart_append_table": increments.mart_append_table,
    "staging_scan_ranges": increments.staging_scan_ranges,
    "stream_second_run": stream.stream_second_run,
    "stream_live_marts": stream.stream_live_marts,
    "products_bought_together": reports.products_bought_together,
    "customer_retention": analysis.customer_retention,
    "customer_scores": analysis.customer_scores,
    "demand_forecast": analysis.demand_forecast,
    "sales_cube": analysis.sales_cube,
    "product_catalog_merge": increments.product_catalog_merge,
    "export_repeats": exports.export_repeats,
    "stream_silent_stores": stream.stream_silent_stores,
}

REFERENCE_SQL: dict[str, str] = {
    "customer_master": reports.CUSTOMER_MASTER_SQL,
    "product_price_history": reports.PRODUCT_PRICE_HISTORY_SQL,
    "revenue_trend": reports.REVENUE_TREND_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_seller": star.DIM_SELLER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_store": star.DIM_STORE_SQL,
    "dim_supplier": star.DIM_SUPPLIER_SQL,
    "dim_product_catalog": star.DIM_PRODUCT_CATALOG_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "name_collision_report": star.NAME_COLLISION_REPORT_SQL,
    "fact_lookup": star.LOOKUP_FACT_SQL,
    "fact_lookup_exact": star.EXACT_LOOKUP_FACT_SQL,
    "join_fanout_report": star.JOIN_FANOUT_REPORT_SQL,
    "fact_profile_compare": star.FACT_PROFILE_COMPARE_SQL,
    "fact_enrich": marts.FACT_ENRICH_SQL,
    "mart_product": marts.MART_PRODUCT_SQL,
    "mart_customer": marts.MART_CUSTOMER_SQL,
    "mart_time": marts.MART_TIME_SQL,
    "mart_store": marts.MART_STORE_SQL,
    "mart_supplier": marts.MART_SUPPLIER_SQL,
    "mart_quality": marts.MART_QUALITY_SQL,
    "mart_reconcile": marts.MART_RECONCILE_SQL,
    "conform_mart_types": marts.CONFORM_MART_TYPES_SQL,
    "mart_write_sorted": marts.MART_WRITE_SORTED_SQL,
    "mart_build_batch": marts.MART_BUILD_BATCH_SQL,
    "monthly_revenue_staging": warehouse.MONTHLY_REVENUE_STAGING_SQL,
    "mart_product_staging": warehouse.MART_PRODUCT_STAGING_SQL,
    "mart_customer_staging": warehouse.MART_CUSTOMER_STAGING_SQL,
    "mart_store_staging": warehouse.MART_STORE_STAGING_SQL,
    "mart_supplier_staging": warehouse.MART_SUPPLIER_STAGING_SQL,
    "mart_quality_staging": warehouse.MART_QUALITY_STAGING_SQL,
    "star_build_batch": warehouse.STAR_BUILD_BATCH_SQL,
    "star_and_marts_batch": warehouse.STAR_AND_MARTS_BATCH_SQL,
    "star_key_check": checks.STAR_KEY_CHECK_SQL,
    "unique_email_check": checks.UNIQUE_EMAIL_CHECK_SQL,
    "foreign_key_check": checks.FOREIGN_KEY_CHECK_SQL,
    "staging_id_check": checks.STAGING_ID_CHECK_SQL,
    "table_row_counts": checks.TABLE_ROW_COUNTS_SQL,
    "preview_first_rows": checks.PREVIEW_FIRST_ROWS_SQL,
    "json_encode": messages.JSON_ENCODE_SQL,
    "json_decode": messages.JSON_DECODE_SQL,
    "stream_decode": stream.STREAM_DECODE_SQL,
    "stream_dim_customer": stream.STREAM_DIM_CUSTOMER_SQL,
    "stream_dim_seller": stream.STREAM_DIM_SELLER_SQL,
    "stream_dim_product": stream.STREAM_DIM_PRODUCT_SQL,
    "stream_dim_store": stream.STREAM_DIM_STORE_SQL,
    "stream_dim_supplier": stream.STREAM_DIM_SUPPLIER_SQL,
    "stream_raw_fact": stream.STREAM_RAW_FACT_SQL,
    "stream_unique_guard": stream.STREAM_UNIQUE_GUARD_SQL,
    "stream_star_fanout": stream.STREAM_STAR_FANOUT_SQL,
    "stream_restart_resume": stream.STREAM_RESTART_RESUME_SQL,
    "dim_overwrite_table": increments.DIM_OVERWRITE_TABLE_SQL,
    "mart_append_table": increments.MART_APPEND_TABLE_SQL,
    "staging_scan_ranges": increments.STAGING_SCAN_RANGES_SQL,
    "stream_live_marts": stream.STREAM_LIVE_MARTS_SQL,
    "products_bought_together": reports.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_retention": analysis.CUSTOMER_RETENTION_SQL,
    "customer_scores": analysis.CUSTOMER_SCORES_SQL,
    "sales_cube": analysis.SALES_CUBE_SQL,
    "stream_silent_stores": stream.STREAM_SILENT_STORES_SQL,
}
