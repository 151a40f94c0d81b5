"""DuckDB reference queries that compute the course jobs' expected results from the inputs."""


def codes_sql(code_type: str, code_col: str, label_col: str) -> str:
    """Build a subquery that selects the codes of one type."""
    return f"""(
        SELECT code_value AS {code_col}, code_name AS {label_col}, parent_value, replaced_by
        FROM shared_codes WHERE code_type = '{code_type}'
    )"""


def course_metrics_sql(
    enrollment_filter: str = "true", review_filter: str = "true"
) -> str:
    """Build a subquery of per-course metrics over the filtered enrollments and reviews."""
    return f"""(
        SELECT courses.*, coalesce(enrolled, 0) AS enrollment_count,
               coalesce(rated, 0) AS rating_count, avg_rating
        FROM courses
        LEFT JOIN (
            SELECT course_id, count(*) AS enrolled FROM enrollments WHERE {enrollment_filter} GROUP BY ALL
        ) USING (course_id)
        LEFT JOIN (
            SELECT course_id, count(*) AS rated, avg(rating) AS avg_rating
            FROM (SELECT DISTINCT * FROM reviews)
            WHERE rating BETWEEN 1 AND 5 AND ({review_filter}) GROUP BY ALL
        ) USING (course_id)
    )"""


_CATEGORIES = codes_sql("course_category", "category_code", "category_name")
_LEVELS = codes_sql("course_level", "level_code", "level_name")
_PREVIOUS_METRICS = course_metrics_sql(
    "enrolled_at < '2025-12-01'", "created_at IS NULL OR created_at < '2025-12-01'"
)
_SCORE_AGGREGATES = """
    count(enrollment_id) AS enrollment_count, count(DISTINCT user_id) AS user_count,
    avg(score) FILTER (shard_year < 2025) AS avg_score,
    avg(score) FILTER (shard_year >= 2025) AS avg_satisfaction
"""

COURSE_OVERVIEW = (
    f"SELECT course_id, title, enrollment_count, avg_rating FROM {course_metrics_sql()}"
)

ENROLLMENT_HISTORY = f"""
    SELECT shard_year, enrollment_id, user_id, category_name, title, progress_pct
    FROM enrollments JOIN courses USING (course_id) JOIN {_CATEGORIES} USING (category_code)
"""

COURSE_CATEGORY_TOTALS = f"""
    SELECT category_code, category_name, count(enrollment_id) AS total_enrollments,
           coalesce(sum(price), 0)::BIGINT AS total_revenue
    FROM {_CATEGORIES}
    LEFT JOIN (SELECT * FROM enrollments JOIN courses USING (course_id)) USING (category_code)
    GROUP BY ALL
"""

DENORMALIZED_COURSES = f"""
    SELECT course_id, enrollment_count, avg_rating, category_name,
           total_enrollments AS category_enrollments, total_revenue AS category_revenue
    FROM {course_metrics_sql()} LEFT JOIN ({COURSE_CATEGORY_TOTALS}) USING (category_code)
"""

COURSES_AFTER_INCREMENT = f"""
    SELECT course_id, c.enrollment_count, c.avg_rating,
           c.enrollment_count - earlier.enrollment_count AS added_enrollments,
           c.rating_count - earlier.rating_count AS added_ratings,
           (sum(c.enrollment_count * c.price) OVER (PARTITION BY c.category_code))::BIGINT
               AS category_revenue
    FROM {course_metrics_sql()} c JOIN {_PREVIOUS_METRICS} earlier USING (course_id)
"""

COURSE_TAGS = """
    SELECT DISTINCT course_id, trim(piece, ' ' || chr(12288)) AS tag_name
    FROM (SELECT course_id, unnest(string_split(tag_list, ',')) AS piece FROM courses)
    WHERE tag_name <> ''
"""

TAG_ENROLLMENTS = f"""
    SELECT tag_name, count(DISTINCT course_id) AS course_count, {_SCORE_AGGREGATES}
    FROM ({COURSE_TAGS}) LEFT JOIN enrollments USING (course_id) GROUP BY tag_name
"""

FIRST_COURSES = """
    SELECT user_id, taken[1] AS first_course_id, taken[2] AS second_course_id,
           taken[3] AS third_course_id, greatest(len(taken) - 3, 0) AS overflow_count
    FROM (
        SELECT user_id, list(course_id ORDER BY enrolled_at, shard_year, enrollment_id) AS taken
        FROM enrollments GROUP BY user_id
    )
"""

DECODED_COURSES = f"""
    SELECT course_id, title, level_code, level_name, category_code, category_name
    FROM courses
    LEFT JOIN {_LEVELS} USING (level_code) LEFT JOIN {_CATEGORIES} USING (category_code)
"""

MERGED_ENROLLMENTS = """
    SELECT shard_year, enrollment_id, user_id, course_id, enrolled_at, progress_pct,
           if(shard_year < 2025, e.score, NULL) AS score,
           if(shard_year >= 2025, e.score, NULL) AS satisfaction
    FROM enrollments e
"""

COURSE_INSTRUCTORS = """
    SELECT course_id, printf('INST%04d', dense_rank() OVER (ORDER BY instructor_name))
               AS instructor_id,
           instructor_name,
           arg_max(instructor_email, course_id) OVER (PARTITION BY instructor_name)
               AS instructor_email
    FROM courses
"""

REPAIRED_COURSES = f"""
    SELECT course_id, instructor_id, instructor_name, level_name,
           coalesce(tags, 0) AS tag_count, coalesce(enrollment_count, 0) AS enrollment_count,
           avg_score, avg_satisfaction
    FROM ({COURSE_INSTRUCTORS})
    JOIN ({DECODED_COURSES}) USING (course_id)
    LEFT JOIN (SELECT course_id, count(*) AS tags FROM ({COURSE_TAGS}) GROUP BY ALL)
        USING (course_id)
    LEFT JOIN (SELECT course_id, {_SCORE_AGGREGATES} FROM enrollments GROUP BY ALL) USING (course_id)
"""

LEARNER_RECORDS = """
    SELECT user_id, course_id, enrolled_at, progress_pct, review_id, rating
    FROM (
        SELECT DISTINCT ON (user_id, course_id) * FROM enrollments
        ORDER BY shard_year DESC, enrollment_id DESC
    )
    FULL JOIN (
        SELECT DISTINCT ON (user_id, course_id) * FROM reviews
        WHERE user_id IS NOT NULL AND course_id IS NOT NULL ORDER BY review_id
    ) USING (user_id, course_id)
"""

REVIEW_LISTING = """
    SELECT *, row_number() OVER (
        ORDER BY course_id NULLS LAST, rating DESC NULLS FIRST, created_at DESC NULLS FIRST,
                 review_id
    ) AS list_position
    FROM (SELECT DISTINCT review_id, course_id, user_id, rating, created_at FROM reviews)
"""

_HAS_ENROLLMENT = """
    user_id IS NOT NULL AND [user_id, course_id] IN
    (SELECT [user_id, course_id] FROM enrollments WHERE progress_pct > 0)
"""

COURSE_SUMMARY_HISTORY = " UNION ALL ".join(
    f"""
    SELECT {increment_no} AS increment_no, course_id, enrollment_count, rating_count, avg_rating,
           (sum(enrollment_count * price) OVER (PARTITION BY category_code))::BIGINT
               AS category_revenue
    FROM {metrics_sql}
    """
    for increment_no, metrics_sql in enumerate(
        (
            f"{course_metrics_sql()} WHERE created_at < '2023-07-01'",
            course_metrics_sql(),
            course_metrics_sql("progress_pct > 0"),
            course_metrics_sql("progress_pct > 0", _HAS_ENROLLMENT),
        )
    )
)
