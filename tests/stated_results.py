"""Map each job whose result can be expressed in SQL to its reference query."""

from tablewright.plans.bookshop import dependencies, normalization, unpacking
from tablewright.plans.bookshop import sql as bookshop_sql
from tablewright.plans.categories import adjacency, closure, reorganization
from tablewright.plans.categories import sql as categories_sql
from tablewright.plans.courses import repair, summaries
from tablewright.plans.courses import reports as course_reports
from tablewright.plans.courses import sql as courses_sql
from tablewright.plans.personnel import (
    certifications,
    divisions,
    migration,
    org_chart,
    transfers,
    views,
)
from tablewright.plans.personnel import sql as personnel_sql
from tablewright.plans.quality import (
    audits,
    consolidation,
    customers,
    inserts,
    references,
)
from tablewright.plans.quality import sql as quality_sql
from tablewright.plans.sales import reports as sales_reports
from tablewright.plans.sales import sql as sales_sql
from tablewright.plans.sales import summary, upkeep
from tablewright.plans.shop import build, changes, deletion, loading, orders, products
from tablewright.plans.shop import sql as shop_sql
from tablewright.plans.tuning import (
    access_paths,
    colocation,
    layouts,
    path_upkeep,
    statistics,
)
from tablewright.plans.tuning import sql as tuning_sql
from tablewright.streaming import courses as course_streams
from tablewright.streaming import sales as sales_streams
from tablewright.streaming import sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    sales_reports.monthly_category_sales: sales_sql.MONTHLY_CATEGORY_SALES,
    sales_reports.customer_order_history: sales_sql.CUSTOMER_ORDER_HISTORY,
    sales_reports.period_category_sales: sales_sql.PERIOD_CATEGORY_SALES,
    sales_reports.prefecture_customer_sales: sales_sql.PREFECTURE_CUSTOMER_SALES,
    sales_reports.order_line_details: sales_sql.ORDER_LINE_DETAILS,
    summary.materialize_sales_summary: sales_sql.MONTHLY_CATEGORY_SALES,
    upkeep.refresh_sales_summary: sales_sql.MONTHLY_SALES_AFTER_CHANGES,
    upkeep.sales_summary_corrections: sales_sql.SUMMARY_CORRECTIONS,
    upkeep.audit_sales_summary_drift: sales_sql.SALES_SUMMARY_DRIFT,
    loading.load_shop_tables: shop_sql.LOADED_ROW_COUNTS,
    build.build_shop_warehouse: shop_sql.LOADED_MONTHLY_SALES,
    products.search_products: shop_sql.PRODUCT_SEARCH_HITS,
    products.match_product_names: shop_sql.PRODUCT_NAME_MATCHES,
    products.low_stock_products: shop_sql.LOW_STOCK_PRODUCTS,
    products.catalog_by_price: shop_sql.CATALOG_BY_PRICE,
    orders.latest_orders: shop_sql.ORDERS_OF_CUSTOMER,
    orders.orders_of_month: shop_sql.ORDERS_OF_MONTH,
    orders.quarter_or_pending_orders: shop_sql.QUARTER_OR_PENDING_ORDERS,
    orders.sales_by_period: shop_sql.SALES_BY_PERIOD,
    orders.nest_order_lines_json: shop_sql.NESTED_ORDER_LINES,
    changes.merge_order_changes: sales_sql.ORDERS_AFTER_CHANGES,
    changes.append_priced_lines: shop_sql.APPENDED_PRICED_LINES,
    changes.month_end_order_append: shop_sql.ORDERS_AFTER_APPEND,
    deletion.delete_cancelled_orders: shop_sql.ORDERS_AFTER_CANCELLATIONS,
    deletion.delete_unpublished_products: shop_sql.PRODUCT_DELETION_OUTCOMES,
    layouts.relayout_shop_reports: tuning_sql.REPORT_TOTALS,
    colocation.colocate_orders_and_lines: tuning_sql.ORDERS_WITH_LINE_TOTALS,
    colocation.maintain_shop_layout: tuning_sql.MATCHED_MONTHS_BY_INCREMENT,
    access_paths.serve_line_lookups: tuning_sql.LOOKED_UP_LINES,
    path_upkeep.append_along_access_paths: tuning_sql.LOOKED_UP_LINES_AFTER_INSERTS,
    path_upkeep.change_along_access_paths: tuning_sql.LOOKED_UP_LINES_AFTER_CHANGES,
    layouts.cluster_product_catalog: tuning_sql.CATEGORY_PRICE_BAND,
    layouts.cluster_orders_by_customer: shop_sql.ORDERS_OF_CUSTOMER,
    layouts.partition_orders_by_month: shop_sql.ORDERS_OF_MONTH,
    statistics.table_row_counts: tuning_sql.TABLE_ROW_COUNTS,
    statistics.profile_shop_columns: tuning_sql.COLUMN_STATISTICS,
    statistics.profile_selectivity: tuning_sql.PREDICATE_SELECTIVITY,
    unpacking.explode_book_orders: bookshop_sql.EXPLODED_BOOK_ORDERS,
    dependencies.check_book_dependencies: bookshop_sql.BROKEN_DEPENDENCIES,
    dependencies.discover_book_dependencies: bookshop_sql.MINIMAL_DEPENDENCIES,
    dependencies.score_near_dependencies: bookshop_sql.DEPENDENCY_SCORES,
    dependencies.find_candidate_keys: bookshop_sql.CANDIDATE_KEYS,
    dependencies.audit_lossless_split: bookshop_sql.LOSSY_SPLITS,
    normalization.normalize_book_orders: bookshop_sql.NORMALIZED_BOOK_ORDERS,
    normalization.rejoin_book_orders: bookshop_sql.REJOINED_BOOK_ORDERS,
    normalization.extract_book_customers: bookshop_sql.EXTRACTED_CUSTOMERS,
    normalization.assign_surrogate_keys: bookshop_sql.SURROGATE_ORDER_KEYS,
    course_reports.course_overview: courses_sql.COURSE_OVERVIEW,
    course_reports.enrollment_history: courses_sql.ENROLLMENT_HISTORY,
    course_reports.course_category_totals: courses_sql.COURSE_CATEGORY_TOTALS,
    course_reports.tag_enrollment_report: courses_sql.TAG_ENROLLMENTS,
    course_reports.first_courses_wide: courses_sql.FIRST_COURSES,
    course_reports.sort_review_listing: courses_sql.REVIEW_LISTING,
    summaries.denormalize_course_summaries: courses_sql.DENORMALIZED_COURSES,
    summaries.apply_course_summary_deltas: courses_sql.COURSES_AFTER_INCREMENT,
    summaries.maintain_course_summaries: courses_sql.COURSE_SUMMARY_HISTORY,
    repair.repair_legacy_courses: courses_sql.REPAIRED_COURSES,
    repair.explode_course_tags: courses_sql.COURSE_TAGS,
    repair.split_code_table: courses_sql.DECODED_COURSES,
    repair.merge_enrollment_shards: courses_sql.MERGED_ENROLLMENTS,
    repair.replace_instructor_key: courses_sql.COURSE_INSTRUCTORS,
    repair.merge_learner_records: courses_sql.LEARNER_RECORDS,
    views.year_end_employee_tenure: personnel_sql.EMPLOYEE_TENURE,
    views.year_end_employee_detail: personnel_sql.EMPLOYEE_DETAIL,
    views.year_end_department_summary: personnel_sql.DEPARTMENT_SUMMARY,
    divisions.division_headcount: personnel_sql.DIVISION_HEADCOUNT,
    divisions.adhoc_division_headcount: personnel_sql.ADHOC_DIVISION_HEADCOUNT,
    divisions.backfill_division_code: personnel_sql.EMPLOYEES_WITH_DIVISION,
    transfers.transfer_requests_long: personnel_sql.TRANSFER_REQUESTS,
    transfers.transfer_demand: personnel_sql.TRANSFER_DEMAND,
    org_chart.employee_managers: personnel_sql.EMPLOYEE_MANAGERS,
    org_chart.org_chart_levels: personnel_sql.ORG_CHART_LEVELS,
    certifications.remap_certification_codes: personnel_sql.CURRENT_CERTIFICATIONS,
    migration.migrate_personnel_schema: personnel_sql.MIGRATED_EMPLOYEES,
    closure.build_category_closure: categories_sql.CATEGORY_CLOSURE,
    closure.category_depths: categories_sql.CATEGORY_DEPTHS,
    closure.subtree_products: categories_sql.SUBTREE_PRODUCTS,
    closure.subtree_sales_rollup: categories_sql.SUBTREE_SALES,
    closure.closure_insert_categories: categories_sql.CLOSURE_AFTER_INSERTS,
    closure.closure_delete_categories: categories_sql.CLOSURES_AFTER_DELETES,
    closure.closure_move_subtrees: categories_sql.CLOSURE_AFTER_MOVES,
    adjacency.category_descendants: categories_sql.CATEGORY_DESCENDANTS,
    adjacency.delete_categories_restrict: categories_sql.CATEGORY_DELETION_OUTCOMES,
    adjacency.delete_categories_reparent: categories_sql.TREE_AFTER_REPARENTING,
    adjacency.delete_category_subtrees: categories_sql.TREE_WITHOUT_RETIRED_SUBTREES,
    adjacency.delete_categories_set_null: categories_sql.LINKS_AFTER_CLEARING,
    reorganization.reorganize_catalog: categories_sql.PRODUCTS_AFTER_REORGANIZING,
    audits.audit_primary_keys: quality_sql.PRIMARY_KEY_VIOLATIONS,
    audits.audit_unique_keys: quality_sql.UNIQUE_KEY_VIOLATIONS,
    audits.audit_required_values: quality_sql.MISSING_VALUES,
    audits.audit_foreign_keys: quality_sql.FOREIGN_KEY_VIOLATIONS,
    audits.audit_value_ranges: quality_sql.RANGE_VIOLATIONS,
    audits.audit_type_fit: quality_sql.TYPE_MISFITS,
    audits.audit_required_children: quality_sql.CHILDLESS_PARENTS,
    audits.audit_hierarchies: quality_sql.UNROOTED_NODES,
    audits.audit_order_total_drift: quality_sql.ORDER_TOTAL_DRIFT,
    customers.cleanse_customers: quality_sql.CLEANSED_CUSTOMERS,
    customers.merge_customer_masters: quality_sql.MERGED_CUSTOMERS,
    consolidation.consolidate_customer_orders: quality_sql.CONSOLIDATED_ORDERS,
    inserts.append_checked_rows: quality_sql.INSERT_OUTCOMES,
    inserts.load_enrollment_years: quality_sql.REGISTERED_ENROLLMENTS,
    inserts.append_hierarchy_nodes: quality_sql.HIERARCHY_OUTCOMES,
    references.discover_references: quality_sql.UNDECLARED_REFERENCES,
    sales_streams.stream_sales_summary: sales_sql.MONTHLY_CATEGORY_SALES,
    sales_streams.stream_sales_summary_changes: sales_sql.MONTHLY_SALES_AFTER_CHANGES,
    sales_streams.stream_line_changes: streaming_sql.CURRENT_LINES,
    course_streams.stream_course_summary: streaming_sql.COURSE_TOTALS,
    course_streams.stream_review_intake: streaming_sql.CLEAN_REVIEWS,
}
