"""Registry of the jobs available from the command line."""

from tablewright.plans import adhoc
from tablewright.plans.bookshop import dependencies, normalization, unpacking
from tablewright.plans.categories import adjacency, closure, reorganization
from tablewright.plans.courses import repair, summaries, uploads
from tablewright.plans.courses import reports as course_reports
from tablewright.plans.personnel import (
    certifications,
    divisions,
    migration,
    org_chart,
    transfers,
    views,
)
from tablewright.plans.quality import (
    audits,
    consolidation,
    customers,
    inserts,
    references,
)
from tablewright.plans.sales import reports as sales_reports
from tablewright.plans.sales import summary, upkeep
from tablewright.plans.shop import (
    build,
    changes,
    deletion,
    generator,
    loading,
    orders,
    products,
)
from tablewright.plans.tuning import (
    access_paths,
    colocation,
    layouts,
    path_upkeep,
    statistics,
)
from tablewright.streaming import courses as course_streams
from tablewright.streaming import sales as sales_streams

JOBS = (
    sales_reports.monthly_category_sales,
    sales_reports.customer_order_history,
    sales_reports.period_category_sales,
    sales_reports.prefecture_customer_sales,
    sales_reports.order_line_details,
    summary.materialize_sales_summary,
    summary.estimate_sales_rollup,
    upkeep.refresh_sales_summary,
    upkeep.sales_summary_corrections,
    upkeep.compact_sales_summary,
    upkeep.audit_sales_summary_drift,
    loading.load_shop_tables,
    build.build_shop_warehouse,
    generator.generate_benchmark_shop,
    generator.generate_shop,
    products.search_products,
    products.find_products,
    products.match_product_names,
    products.low_stock_products,
    products.catalog_by_price,
    orders.latest_orders,
    orders.orders_of_month,
    orders.quarter_or_pending_orders,
    orders.sales_by_period,
    orders.nest_order_lines_json,
    changes.merge_order_changes,
    changes.append_priced_lines,
    changes.append_orders_with_defaults,
    changes.month_end_order_append,
    deletion.delete_cancelled_orders,
    deletion.delete_unpublished_products,
    layouts.relayout_shop_reports,
    colocation.colocate_orders_and_lines,
    colocation.maintain_shop_layout,
    colocation.add_layout_increment,
    colocation.compact_shop_layout,
    access_paths.serve_line_lookups,
    path_upkeep.append_along_access_paths,
    path_upkeep.change_along_access_paths,
    path_upkeep.audit_access_paths,
    path_upkeep.compact_access_paths,
    layouts.cluster_product_catalog,
    layouts.cluster_orders_by_customer,
    layouts.partition_orders_by_month,
    statistics.table_row_counts,
    statistics.table_storage_report,
    statistics.profile_shop_columns,
    statistics.profile_selectivity,
    statistics.estimate_column_cardinality,
    statistics.estimate_common_values,
    statistics.estimate_histogram_bounds,
    unpacking.explode_book_orders,
    dependencies.check_book_dependencies,
    dependencies.discover_book_dependencies,
    dependencies.discover_all_book_dependencies,
    dependencies.score_near_dependencies,
    dependencies.find_candidate_keys,
    dependencies.audit_lossless_split,
    normalization.normalize_book_orders,
    normalization.rejoin_book_orders,
    normalization.extract_book_customers,
    normalization.synthesize_normal_form,
    normalization.assign_surrogate_keys,
    course_reports.course_overview,
    course_reports.enrollment_history,
    course_reports.course_category_totals,
    course_reports.tag_enrollment_report,
    course_reports.first_courses_wide,
    course_reports.sort_review_listing,
    summaries.denormalize_course_summaries,
    summaries.apply_course_summary_deltas,
    summaries.maintain_course_summaries,
    summaries.add_course_increment,
    summaries.audit_course_summary_drift,
    repair.repair_legacy_courses,
    repair.explode_course_tags,
    repair.split_code_table,
    repair.merge_enrollment_shards,
    repair.replace_instructor_key,
    repair.merge_learner_records,
    uploads.append_review_batches,
    views.year_end_employee_tenure,
    views.year_end_employee_detail,
    views.year_end_department_summary,
    views.employee_tenure,
    views.employee_detail,
    views.department_summary,
    divisions.division_headcount,
    divisions.adhoc_division_headcount,
    divisions.backfill_division_code,
    transfers.transfer_requests_long,
    transfers.transfer_demand,
    org_chart.employee_managers,
    org_chart.org_chart_levels,
    certifications.remap_certification_codes,
    migration.migrate_personnel_schema,
    closure.build_category_closure,
    closure.category_depths,
    closure.subtree_products,
    closure.subtree_sales_rollup,
    closure.audit_closure_drift,
    closure.closure_insert_categories,
    closure.closure_delete_categories,
    closure.closure_move_subtrees,
    adjacency.category_descendants,
    adjacency.delete_categories_restrict,
    adjacency.delete_categories_reparent,
    adjacency.delete_category_subtrees,
    adjacency.delete_categories_set_null,
    reorganization.reorganize_catalog,
    audits.audit_primary_keys,
    audits.audit_unique_keys,
    audits.audit_required_values,
    audits.audit_foreign_keys,
    audits.audit_value_ranges,
    audits.audit_type_fit,
    audits.audit_required_children,
    audits.audit_hierarchies,
    audits.audit_order_total_drift,
    customers.cleanse_customers,
    customers.merge_customer_masters,
    consolidation.consolidate_customer_orders,
    inserts.append_checked_rows,
    inserts.load_enrollment_year,
    inserts.load_enrollment_years,
    inserts.append_hierarchy_nodes,
    references.discover_references,
    adhoc.query_tables,
    sales_streams.stream_sales_summary,
    sales_streams.stream_sales_summary_changes,
    sales_streams.stream_line_changes,
    course_streams.stream_course_summary,
    course_streams.stream_review_intake,
)
