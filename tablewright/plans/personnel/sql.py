"""DuckDB reference queries that compute the personnel jobs' results from the input tables."""

from tablewright.plans.courses.sql import codes_sql

_DEPARTMENTS = codes_sql("department", "dept_code", "dept_name")
_DIVISION = """
    CASE WHEN dept_code IN ('D01', 'D02') THEN '01'
         WHEN dept_code IN ('D03', 'D04') THEN '02'
         WHEN dept_code IN ('D05', 'D06') THEN '03' END AS division_code
"""

EMPLOYEE_TENURE = """
    SELECT emp_id, emp_name, dept_code, hire_date, salary,
           year(age(TIMESTAMP '2026-02-28', hire_date::TIMESTAMP))::INT AS tenure_years
    FROM employees
"""

EMPLOYEE_DETAIL = f"""
    SELECT emp_id, emp_name, dept_name, hire_date, salary, tenure_years
    FROM ({EMPLOYEE_TENURE}) JOIN {_DEPARTMENTS} USING (dept_code)
"""

DEPARTMENT_SUMMARY = f"""
    SELECT dept_name, count(*) AS emp_count, avg(salary) AS avg_salary,
           avg(tenure_years) AS avg_tenure
    FROM ({EMPLOYEE_DETAIL}) GROUP BY dept_name
"""

DIVISION_HEADCOUNT = f"""
    SELECT division_code, division_name, count(emp_id) AS headcount
    FROM {codes_sql("division", "division_code", "division_name")}
    LEFT JOIN (SELECT * FROM employees JOIN {_DEPARTMENTS} USING (dept_code)) staff
        ON staff.parent_value = division_code
    GROUP BY ALL
"""

ADHOC_DIVISION_HEADCOUNT = f"""
    SELECT {_DIVISION}, count(*) AS headcount, count(DISTINCT dept_code) AS department_count
    FROM employees GROUP BY ALL
"""

EMPLOYEES_WITH_DIVISION = f"""
    SELECT emp_id, emp_name, dept_code, hire_date, salary, {_DIVISION} FROM employees
"""

TRANSFER_REQUESTS = """
    SELECT * FROM (
        SELECT emp_id, unnest([1, 2, 3]) AS priority,
               unnest([first_choice, second_choice, third_choice]) AS wished_dept
        FROM employees
    )
    WHERE wished_dept IS NOT NULL
"""

TRANSFER_DEMAND = f"""
    SELECT dept_code, dept_name,
           (SELECT count(*) FROM employees e WHERE e.dept_code = d.dept_code) AS headcount,
           (SELECT count(*) FROM employees WHERE first_choice = d.dept_code) AS first_wishes,
           (SELECT count(*) FROM employees WHERE second_choice = d.dept_code) AS second_wishes,
           (SELECT count(*) FROM employees WHERE third_choice = d.dept_code) AS third_wishes
    FROM {_DEPARTMENTS} d
"""

EMPLOYEE_MANAGERS = """
    SELECT e.emp_id, e.emp_name, e.manager_id, m.emp_name AS manager_name,
           count(r.emp_id) AS report_count,
           string_agg(r.emp_id, ',' ORDER BY r.emp_id) AS report_ids
    FROM employees e
    LEFT JOIN employees m ON m.emp_id = e.manager_id
    LEFT JOIN employees r ON r.manager_id = e.emp_id
    GROUP BY ALL
"""

ORG_CHART_LEVELS = """
    WITH RECURSIVE chart AS (
        SELECT emp_id, emp_id AS top_id, 0 AS depth, emp_id AS command_chain
        FROM employees WHERE manager_id IS NULL
        UNION ALL
        SELECT e.emp_id, top_id, depth + 1, command_chain || '/' || e.emp_id
        FROM employees e JOIN chart ON e.manager_id = chart.emp_id
    )
    SELECT * FROM chart
"""

CURRENT_CERTIFICATIONS = f"""
    WITH RECURSIVE master AS {codes_sql("certification", "code", "cert_name")},
    succession AS (
        SELECT code, code AS last_code, 0 AS steps
        FROM (
            SELECT code FROM master WHERE replaced_by IS NULL
            UNION SELECT replaced_by FROM master WHERE replaced_by NOT IN (SELECT code FROM master)
        )
        UNION ALL
        SELECT master.code, last_code, steps + 1
        FROM master JOIN succession ON master.replaced_by = succession.code
    )
    SELECT emp_id, cert_code AS old_code, coalesce(last_code, cert_code) AS new_code,
           if(cert_code IS NULL, NULL, coalesce(steps, 0)) AS revisions, cert_name
    FROM employees
    LEFT JOIN succession ON succession.code = cert_code
    LEFT JOIN master ON master.code = coalesce(last_code, cert_code)
"""

MIGRATED_EMPLOYEES = f"""
    WITH current AS (
        SELECT current_code, row_number() OVER (ORDER BY current_code) AS cert_id
        FROM {codes_sql("certification", "current_code", "name")} WHERE replaced_by IS NULL
    )
    SELECT emp_id, dept_name, division_name, cert_id, current_code,
           if(first_choice IS NULL, 0, list_count([first_choice, second_choice, third_choice]))
               AS wish_count
    FROM employees
    JOIN {_DEPARTMENTS} d USING (dept_code)
    LEFT JOIN {codes_sql("division", "division_code", "division_name")} v
        ON division_code = d.parent_value
    JOIN ({CURRENT_CERTIFICATIONS}) USING (emp_id)
    LEFT JOIN current ON current_code = new_code
"""
