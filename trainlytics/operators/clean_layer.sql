-- Clean and staging layers written as plain SQL (DuckDB dialect), used to
-- check the Spark operators. The raw tables hris_employees, course_catalog,
-- lms_completions and role_skills are expected as views under those names.
t_employees AS (
    SELECT
        employee_id AS raw_employee_id,
        role_title AS raw_role_title,
        NULLIF(employee_id, '') AS employee_id,
        CASE WHEN NULLIF(trim(department, ' '), '') IS NULL THEN NULL
             ELSE array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '),
                                                 lambda w: upper(w[1]) || w[2:]), ' ') END AS department,
        NULLIF(role_title, '') AS role_title,
        CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE) END AS hire_date,
        NULLIF(manager_id, '') AS manager_id
    FROM hris_employees
),
clean_employees AS (
    SELECT employee_id, department, role_title, hire_date, manager_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY employee_id
            ORDER BY department ASC NULLS LAST, role_title ASC NULLS LAST,
                     hire_date ASC NULLS LAST, manager_id ASC NULLS LAST) AS rn
        FROM t_employees
    ) WHERE rn = 1
),
stage_employees AS (
    SELECT raw_employee_id AS employee_id, department, raw_role_title AS role_title, hire_date, manager_id
    FROM t_employees
),
t_courses AS (
    SELECT
        course_id AS raw_course_id,
        course_title AS raw_course_title,
        target_skill AS raw_target_skill,
        NULLIF(course_id, '') AS course_id,
        NULLIF(course_title, '') AS course_title,
        NULLIF(target_skill, '') AS target_skill,
        CASE WHEN regexp_full_match(trim(NULLIF(estimated_hours, ''), ' '), '[0-9]+')
             THEN TRY_CAST(trim(estimated_hours, ' ') AS INTEGER) END AS estimated_hours
    FROM course_catalog
),
clean_courses AS (
    SELECT course_id, course_title, target_skill, estimated_hours
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY course_id
            ORDER BY course_title ASC NULLS LAST, target_skill ASC NULLS LAST,
                     estimated_hours ASC NULLS LAST) AS rn
        FROM t_courses
    ) WHERE rn = 1
),
stage_courses AS (
    SELECT raw_course_id AS course_id, raw_course_title AS course_title,
           raw_target_skill AS target_skill, estimated_hours
    FROM t_courses
),
p_events AS (
    SELECT
        NULLIF(event_id, '') AS event_id,
        NULLIF(employee_id, '') AS employee_id,
        NULLIF(course_id, '') AS course_id,
        NULLIF(enrolled_date, '') AS enrolled_text,
        NULLIF(completed_date, '') AS completed_text,
        CASE WHEN regexp_full_match(NULLIF(enrolled_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(enrolled_date, '%Y-%m-%d') AS DATE) END AS enrolled_date,
        CASE WHEN regexp_full_match(NULLIF(completed_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(completed_date, '%Y-%m-%d') AS DATE) END AS completed_date,
        CASE WHEN regexp_full_match(trim(NULLIF(quiz_score, ''), ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(quiz_score, ' ') AS DOUBLE) END AS quiz_score,
        NULLIF(status, '') AS raw_status
    FROM lms_completions
),
v_events AS (
    SELECT * FROM p_events
    WHERE NOT (enrolled_text IS NOT NULL AND enrolled_date IS NULL)
      AND NOT (completed_text IS NOT NULL AND completed_date IS NULL)
),
clean_completions_rs AS (
    SELECT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score,
           CASE WHEN completed_date IS NOT NULL THEN 'completed' ELSE raw_status END AS status,
           CAST(date_diff('day', enrolled_date, completed_date) AS INTEGER) AS days_to_complete,
           raw_status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id, employee_id, course_id, enrolled_date
            ORDER BY completed_date DESC NULLS LAST, quiz_score DESC NULLS LAST,
                     raw_status ASC NULLS LAST) AS rn
        FROM v_events
    ) WHERE rn = 1
),
clean_completions AS (
    SELECT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score, status, days_to_complete
    FROM clean_completions_rs
),
d_events AS (
    SELECT DISTINCT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score, status, event_ts
    FROM lms_completions
),
pd_events AS (
    SELECT
        NULLIF(event_id, '') AS event_id,
        NULLIF(employee_id, '') AS employee_id,
        NULLIF(course_id, '') AS course_id,
        NULLIF(enrolled_date, '') AS enrolled_text,
        NULLIF(completed_date, '') AS completed_text,
        CASE WHEN regexp_full_match(NULLIF(enrolled_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(enrolled_date, '%Y-%m-%d') AS DATE) END AS enrolled_date,
        CASE WHEN regexp_full_match(NULLIF(completed_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(completed_date, '%Y-%m-%d') AS DATE) END AS completed_date,
        CASE WHEN regexp_full_match(trim(NULLIF(quiz_score, ''), ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(quiz_score, ' ') AS DOUBLE) END AS quiz_score,
        NULLIF(status, '') AS raw_status
    FROM d_events
),
stage_completions_rs AS (
    SELECT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score,
           CASE WHEN completed_date IS NOT NULL THEN 'completed' ELSE raw_status END AS status,
           CAST(date_diff('day', enrolled_date, completed_date) AS INTEGER) AS days_to_complete,
           raw_status
    FROM pd_events
    WHERE NOT (enrolled_text IS NOT NULL AND enrolled_date IS NULL)
      AND NOT (completed_text IS NOT NULL AND completed_date IS NULL)
),
stage_completions AS (
    SELECT event_id, employee_id, course_id, enrolled_date, completed_date, quiz_score, status, days_to_complete
    FROM stage_completions_rs
),
course_skill AS (
    SELECT course_id, target_skill AS skill FROM clean_courses
),
enriched AS (
    SELECT e.*, c.skill, p.department, p.role_title
    FROM clean_completions e
    LEFT JOIN course_skill c ON e.course_id = c.course_id
    LEFT JOIN clean_employees p ON e.employee_id = p.employee_id
),
coverage AS (
    SELECT employee_id, department, role_title, skill,
           CAST(max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS INTEGER) AS skill_completed,
           max(quiz_score) AS best_quiz_score,
           CAST(min(days_to_complete) AS INTEGER) AS fastest_days_to_complete,
           CAST(count(*) AS BIGINT) AS attempts
    FROM enriched
    GROUP BY ALL
),
enriched_mart AS (
    SELECT e.*, c.target_skill AS skill, p.department, p.role_title
    FROM stage_completions e
    LEFT JOIN stage_courses c ON e.course_id = c.course_id
    LEFT JOIN stage_employees p ON e.employee_id = p.employee_id
),
coverage_mart AS (
    SELECT employee_id, department, role_title, skill,
           CAST(max(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS INTEGER) AS skill_completed,
           max(quiz_score) AS best_quiz_score,
           CAST(min(days_to_complete) AS INTEGER) AS fastest_days_to_complete,
           CAST(count(*) AS BIGINT) AS attempts
    FROM enriched_mart
    GROUP BY ALL
),
rollup AS (
    SELECT employee_id,
           min(department) AS department,
           min(role_title) AS role_title,
           CAST(sum(attempts) AS BIGINT) AS total_attempts,
           CAST(sum(skill_completed) AS BIGINT) AS skills_completed,
           CAST(count(DISTINCT skill) AS BIGINT) AS skills_touched,
           avg(best_quiz_score) AS avg_quiz_score,
           avg(fastest_days_to_complete) AS avg_days_to_complete
    FROM coverage
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
),
dept_mart AS (
    SELECT department,
           CAST(count(DISTINCT employee_id) AS BIGINT) AS employees_engaged,
           CAST(sum(skill_completed) AS BIGINT) AS completions,
           CASE WHEN count(best_quiz_score) = 0 THEN NULL
                ELSE sign(sum(CAST(round(best_quiz_score * 1000000) AS HUGEINT)))
                     * ((2 * abs(sum(CAST(round(best_quiz_score * 1000000) AS HUGEINT))) * 10 + count(best_quiz_score) * 1000000)
                        // (2 * count(best_quiz_score) * 1000000)) / 10.0 END AS avg_quiz_score,
           CASE WHEN count(fastest_days_to_complete) = 0 THEN NULL
                ELSE sign(sum(CAST(fastest_days_to_complete AS HUGEINT)))
                     * ((2 * abs(sum(CAST(fastest_days_to_complete AS HUGEINT))) * 10 + count(fastest_days_to_complete))
                        // (2 * count(fastest_days_to_complete))) / 10.0 END AS avg_days_to_complete
    FROM coverage_mart
    GROUP BY department
),
accepted_skills AS (
    SELECT * FROM (VALUES ('stream_processing'), ('data_visualization'), ('cloud_cost_control'),
                          ('incident_response'), ('contract_drafting'), ('people_coaching'),
                          ('budget_forecasting'), ('privacy_compliance'), ('supplier_negotiation'),
                          ('statistics_basics'), ('service_design'), ('workplace_safety')) t(skill)
),
source_checks AS (
    SELECT 'hris_employees' AS table_name, 'employee_id' AS column_name, 'not_null' AS test,
           (SELECT CAST(count(*) AS BIGINT) FROM hris_employees WHERE employee_id IS NULL) AS failures
    UNION ALL SELECT 'hris_employees', 'employee_id', 'unique',
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT employee_id FROM hris_employees WHERE employee_id IS NOT NULL
                                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'course_catalog', 'course_id', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM course_catalog WHERE course_id IS NULL)
    UNION ALL SELECT 'course_catalog', 'course_id', 'unique',
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT course_id FROM course_catalog WHERE course_id IS NOT NULL
                                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'lms_completions', 'event_id', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM lms_completions WHERE event_id IS NULL)
),
mart_checks AS (
    SELECT 'fct_employee_skill_coverage' AS table_name, 'employee_id,skill' AS column_name, 'unique_combination' AS test,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT employee_id, skill FROM coverage_mart GROUP BY ALL HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'fct_employee_skill_coverage', 'employee_id', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM coverage_mart WHERE employee_id IS NULL)
    UNION ALL SELECT 'fct_employee_skill_coverage', 'skill', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM coverage_mart WHERE skill IS NULL)
    UNION ALL SELECT 'fct_employee_skill_coverage', 'skill', 'accepted_values',
           (SELECT CAST(count(DISTINCT skill) AS BIGINT) FROM coverage_mart
            WHERE skill IS NOT NULL AND skill NOT IN (SELECT skill FROM accepted_skills))
    UNION ALL SELECT 'fct_employee_skill_coverage', 'skill_completed', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM coverage_mart WHERE skill_completed IS NULL)
    UNION ALL SELECT 'fct_employee_skill_coverage', 'skill_completed', 'accepted_values',
           (SELECT CAST(count(DISTINCT skill_completed) AS BIGINT) FROM coverage_mart
            WHERE skill_completed IS NOT NULL AND skill_completed NOT IN (0, 1))
    UNION ALL SELECT 'fct_employee_skill_coverage', 'best_quiz_score', 'accepted_range',
           (SELECT CAST(count(*) AS BIGINT) FROM coverage_mart WHERE best_quiz_score < 0 OR best_quiz_score > 100)
    UNION ALL SELECT 'rpt_department_training_summary', 'department', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM dept_mart WHERE department IS NULL)
    UNION ALL SELECT 'rpt_department_training_summary', 'department', 'unique',
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT department FROM dept_mart WHERE department IS NOT NULL
                                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'rpt_department_training_summary', 'employees_engaged', 'not_null',
           (SELECT CAST(count(*) AS BIGINT) FROM dept_mart WHERE employees_engaged IS NULL)
),
rated AS (
    SELECT *, CASE WHEN skills_touched = 0 THEN 0.0 ELSE skills_completed / skills_touched END AS completion_rate
    FROM rollup
),
feature_medians AS (
    SELECT median(avg_quiz_score) AS m_score, median(avg_days_to_complete) AS m_days,
           median(completion_rate) AS m_rate
    FROM rated
),
features AS (
    SELECT r.employee_id, r.department, r.role_title, r.total_attempts, r.skills_completed, r.skills_touched,
           coalesce(r.avg_quiz_score, m.m_score) AS avg_quiz_score,
           coalesce(r.avg_days_to_complete, m.m_days) AS avg_days_to_complete,
           r.completion_rate,
           CAST(coalesce(r.completion_rate > m.m_rate, false) AS INTEGER) AS high_completer
    FROM rated r, feature_medians m
),
label_codes AS (
    SELECT 'department' AS column_name, value,
           CAST(CASE WHEN value IS NULL THEN (SELECT count(DISTINCT department) FROM features)
                     ELSE dense_rank() OVER (PARTITION BY value IS NULL ORDER BY value) - 1 END AS INTEGER) AS code,
           employees
    FROM (SELECT department AS value, CAST(count(*) AS BIGINT) AS employees FROM features GROUP BY 1)
    UNION ALL
    SELECT 'role_title', value,
           CAST(CASE WHEN value IS NULL THEN (SELECT count(DISTINCT role_title) FROM features)
                     ELSE dense_rank() OVER (PARTITION BY value IS NULL ORDER BY value) - 1 END AS INTEGER),
           employees
    FROM (SELECT role_title AS value, CAST(count(*) AS BIGINT) AS employees FROM features GROUP BY 1)
),
rule_scored AS (
    SELECT *, total_attempts - skills_touched AS score,
           CASE WHEN total_attempts - skills_touched >= 3 THEN 1 ELSE 0 END AS prediction
    FROM features
)
