"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tablewright.plans.courses.sql import course_metrics_sql
from tablewright.plans.sales.sql import LINES_AFTER_CHANGES

CURRENT_LINES = (
    f"SELECT * REPLACE (unit_price::BIGINT AS unit_price) FROM ({LINES_AFTER_CHANGES})"
)

COURSE_TOTALS = f"""
    SELECT course_id, enrollment_count, enrollment_count * price AS revenue,
           rating_count, avg_rating
    FROM {course_metrics_sql()}
"""

CLEAN_REVIEWS = """
    SELECT DISTINCT ON (user_id, course_id)
           user_id, course_id, review_id, rating, comment_text, created_at
    FROM reviews SEMI JOIN courses USING (course_id)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND rating BETWEEN 1 AND 5
    ORDER BY review_id
"""
