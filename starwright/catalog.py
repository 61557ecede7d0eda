"""Registry of jobs that can be run by name from the CLI."""

from starwright.plans import (
    amount_outliers,
    assessment,
    audit_reports,
    cleaning,
    cleaning_reports,
    csv_import,
    dashboard_refresh,
    dashboards,
    date_inference,
    deletions,
    diagnosis,
    end_to_end,
    incremental,
    ingestion,
    line_items,
    missing_values,
    monitoring,
    profiles,
    publishing,
    reconciled,
    refresh,
    value_repairs,
    version_changes,
    warehouse,
)
from starwright.streaming import csv_landing, item_checks, order_changes

_JOBS = (
    csv_import.import_csv_exports,
    csv_import.csv_faults,
    ingestion.ingest_item_csv,
    ingestion.ingest_seller_csv,
    assessment.assess_raw_tables,
    assessment.assess_csv_exports,
    assessment.scorecard_orders,
    assessment.scorecard_order_items,
    assessment.scorecard_customers_sellers,
    assessment.scorecard_catalog,
    assessment.quality_overall_scores,
    assessment.quality_comparison,
    assessment.quality_row_flags,
    assessment.validity_exceptions,
    assessment.validity_counts,
    assessment.consistency_breakdown,
    assessment.shipping_deadline_breaches,
    assessment.orphan_references,
    assessment.duplicate_key_rows,
    assessment.quality_by_month,
    monitoring.assess_deliveries,
    line_items.scorecard_custom_rules,
    audit_reports.quality_findings,
    audit_reports.audit_documents,
    audit_reports.audit_narrative,
    reconciled.constraint_violations,
    reconciled.reconciled_failed_casts,
    reconciled.load_reconciled_layer,
    diagnosis.diagnose_raw_tables,
    missing_values.missing_summary,
    missing_values.missing_by_status,
    missing_values.missing_row_rate,
    missing_values.missing_patterns,
    missing_values.missing_chi_square,
    missing_values.missing_logit_orders,
    missing_values.missingness_features,
    missing_values.missing_logit_category,
    missing_values.missing_welch_tests,
    profiles.column_profile,
    profiles.skew_profile,
    profiles.scale_amounts,
    profiles.approx_amount_quantiles,
    profiles.approx_distinct_counts,
    amount_outliers.outlier_iqr,
    amount_outliers.outlier_zscore,
    amount_outliers.outlier_modified_z,
    amount_outliers.outlier_isolation_forest,
    amount_outliers.outlier_forest_reuse,
    amount_outliers.outlier_local_factor,
    amount_outliers.outlier_product_measures,
    amount_outliers.outlier_consensus,
    amount_outliers.outlier_scorecard,
    amount_outliers.outlier_all_methods,
    amount_outliers.outlier_top_prices,
    amount_outliers.outlier_iqr_by_category,
    cleaning.clean_raw_tables,
    cleaning.cleaned_order_items,
    cleaning.clean_step_counts,
    cleaning.quality_before_after,
    cleaning_reports.clean_audit_summary,
    cleaning_reports.order_lineage,
    cleaning_reports.compare_job_settings,
    value_repairs.standardize_cities,
    value_repairs.canonicalize_cities,
    value_repairs.repair_seller_cities,
    value_repairs.city_spelling_clusters,
    value_repairs.city_fuzzy_matches,
    value_repairs.suggested_city_aliases,
    value_repairs.normalize_order_dates,
    date_inference.infer_date_formats,
    value_repairs.repair_chronology,
    value_repairs.winsorize_amounts,
    value_repairs.impute_global,
    value_repairs.impute_grouped,
    value_repairs.impute_constant_and_flag,
    value_repairs.impute_order_times,
    value_repairs.missing_before_after,
    value_repairs.category_fuzzy_correct,
    value_repairs.category_normalize_labels,
    value_repairs.category_dedupe,
    value_repairs.dedupe_order_items,
    value_repairs.audit_cell_changes,
    value_repairs.audit_step_summary,
    deletions.category_promote_or_drop,
    deletions.delete_invalid_customers,
    deletions.delete_blocked_sellers,
    deletions.delete_shipped_before_purchase,
    deletions.delete_canceled_orders,
    deletions.delete_incomplete_orders,
    deletions.delete_uncategorized_products,
    deletions.delete_orphans,
    deletions.delete_impact,
    warehouse.build_star_schema,
    warehouse.export_star_csv,
    warehouse.warehouse_violations,
    warehouse.fact_table,
    warehouse.fact_reconciliation,
    warehouse.warehouse_base,
    warehouse.time_dimensions,
    warehouse.location_dimensions,
    warehouse.category_dimension,
    dashboards.rollup_category_month,
    dashboards.rollup_locations,
    dashboards.delivery_by_route,
    incremental.star_incremental_load,
    incremental.upsert_orders,
    refresh.refresh_warehouse,
    refresh.refreshed_warehouse_base,
    dashboard_refresh.refresh_rollups,
    publishing.warehouse_versions,
    version_changes.warehouse_changes,
    end_to_end.raw_to_warehouse,
    csv_landing.stream_csv_landing,
    order_changes.stream_order_state,
    order_changes.stream_quality_by_day,
    item_checks.stream_item_quarantine,
    item_checks.stream_deadline_breaches,
    item_checks.stream_outlier_screen,
)

JOBS = {job.__name__: job for job in _JOBS}
