"""Catalogue of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import checks, customer_value, modelling, profiling, reports, sales, streams, traffic

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "raw_table_load": modelling.raw_table_load,
    "dim_users": modelling.dim_users,
    "gender_normalization": modelling.gender_normalization,
    "dim_products": modelling.dim_products,
    "dim_distribution_centers": modelling.dim_distribution_centers,
    "order_item_fact": modelling.order_item_fact,
    "build_sales_model": modelling.build_sales_model,
    "clean_sales": modelling.clean_sales,
    "return_flags_from_status": modelling.return_flags_from_status,
    "event_user_classification": modelling.event_user_classification,
    "order_item_quarantine": modelling.order_item_quarantine,
    "sales_export_roundtrip": modelling.sales_export_roundtrip,
    "base_quality_checks": checks.base_quality_checks,
    "duplicate_key_counts": checks.duplicate_key_counts,
    "foreign_key_orphans": checks.foreign_key_orphans,
    "invalid_order_timestamps": checks.invalid_order_timestamps,
    "product_price_validity": checks.product_price_validity,
    "sales_grain_reconciliation": checks.sales_grain_reconciliation,
    "duplicate_row_count": checks.duplicate_row_count,
    "duplicate_rows": checks.duplicate_rows,
    "missing_value_profile": checks.missing_value_profile,
    "column_type_overview": checks.column_type_overview,
    "fulfillment_flag_rates": checks.fulfillment_flag_rates,
    "flag_combinations": checks.flag_combinations,
    "table_preview": checks.table_preview,
    "revenue_totals": sales.revenue_totals,
    "status_distribution": sales.status_distribution,
    "revenue_by_month": sales.revenue_by_month,
    "mom_revenue_growth": sales.mom_revenue_growth,
    "peak_and_low_months": sales.peak_and_low_months,
    "revenue_by_category_month": sales.revenue_by_category_month,
    "revenue_by_country_month": sales.revenue_by_country_month,
    "revenue_by_traffic_source": sales.revenue_by_traffic_source,
    "distribution_center_revenue": sales.distribution_center_revenue,
    "margin_by_category": sales.margin_by_category,
    "category_margin_trend": sales.category_margin_trend,
    "signup_to_purchase_by_source": sales.signup_to_purchase_by_source,
    "top_categories_by_revenue": sales.top_categories_by_revenue,
    "top_priced_items": sales.top_priced_items,
    "top_margin_items": sales.top_margin_items,
    "top_brands_by_volume": sales.top_brands_by_volume,
    "top_brand_items": sales.top_brand_items,
    "unsold_stock_by_center": sales.unsold_stock_by_center,
    "approx_distinct_users_by_month": sales.approx_distinct_users_by_month,
    "overall_return_rate": sales.overall_return_rate,
    "return_rate_by_month": sales.return_rate_by_month,
    "return_rate_by_category": sales.return_rate_by_category,
    "return_rate_by_brand": sales.return_rate_by_brand,
    "return_rate_by_department": sales.return_rate_by_department,
    "return_prediction": sales.return_prediction,
    "fulfillment_lead_times": sales.fulfillment_lead_times,
    "repeat_purchase_rate": customer_value.repeat_purchase_rate,
    "return_rate_by_price_band": sales.return_rate_by_price_band,
    "inventory_age_by_center": sales.inventory_age_by_center,
    "session_conversion_by_day": traffic.session_conversion_by_day,
    "customer_segment_by_country": customer_value.customer_segment_by_country,
    "brand_margin_ranking": sales.brand_margin_ranking,
    "order_size_distribution": sales.order_size_distribution,
    "customer_rfm_measures": customer_value.customer_rfm_measures,
    "customer_value_rank": customer_value.customer_value_rank,
    "customer_rfm_scores": customer_value.customer_rfm_scores,
    "segment_summary": customer_value.segment_summary,
    "rfm_code_summary": customer_value.rfm_code_summary,
    "top_rfm_codes": customer_value.top_rfm_codes,
    "customer_churn_risk": customer_value.customer_churn_risk,
    "cohort_retention": customer_value.cohort_retention,
    "numeric_summary": profiling.numeric_summary,
    "timestamp_summary": profiling.timestamp_summary,
    "categorical_summary": profiling.categorical_summary,
    "value_frequencies": profiling.value_frequencies,
    "top_text_values": profiling.top_text_values,
    "money_quantiles": profiling.money_quantiles,
    "approx_money_quantiles": profiling.approx_money_quantiles,
    "iqr_outliers": profiling.iqr_outliers,
    "money_histogram": profiling.money_histogram,
    "log_money_histogram": profiling.log_money_histogram,
    "auto_bin_histogram": profiling.auto_bin_histogram,
    "money_density_curve": profiling.money_density_curve,
    "normal_qq_points": profiling.normal_qq_points,
    "money_box_stats": profiling.money_box_stats,
    "bi_sales_cube": sales.bi_sales_cube,
    "product_stock_ledger": sales.product_stock_ledger,
    "order_traffic_attribution": traffic.order_traffic_attribution,
    "product_page_conversion": traffic.product_page_conversion,
    "raw_table_profile": profiling.raw_table_profile,
    "event_type_counts_by_user_type": traffic.event_type_counts_by_user_type,
    "anonymous_event_share_by_month": traffic.anonymous_event_share_by_month,
    "session_summary": traffic.session_summary,
    "session_funnel_by_source": traffic.session_funnel_by_source,
    "approx_event_visitors_by_day": traffic.approx_event_visitors_by_day,
    "top_event_users": traffic.top_event_users,
    "sales_report_export": reports.sales_report_export,
    "report_csv_roundtrip": reports.report_csv_roundtrip,
    "visit_revenue": traffic.visit_revenue,
    "products_bought_together": sales.products_bought_together,
    "month_end_reports": sales.month_end_reports,
    "money_quantiles_by_range": profiling.money_quantiles_by_range,
    "percent_repair": reports.percent_repair,
    "monthly_report_date_filter": reports.monthly_report_date_filter,
    "report_date_bounds": reports.report_date_bounds,
    "dashboard_kpis": reports.dashboard_kpis,
    "dashboard_chart_series": reports.dashboard_chart_series,
    "dashboard_series_summary": reports.dashboard_series_summary,
    "top_return_rate_groups": reports.top_return_rate_groups,
    "events_per_day_stream": streams.events_per_day_stream,
    "abandoned_carts": streams.abandoned_carts,
    "streaming_revenue_by_month": streams.streaming_revenue_by_month,
    "streaming_event_classification": streams.streaming_event_classification,
}
