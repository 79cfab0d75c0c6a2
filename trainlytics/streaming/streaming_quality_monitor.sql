WITH flags AS (
    SELECT
        event_id IS NULL AS null_event_id,
        NULLIF(employee_id, '') IS NULL AS blank_employee,
        (NULLIF(enrolled_date, '') IS NOT NULL AND (NOT regexp_full_match(enrolled_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                   OR try_strptime(enrolled_date, '%Y-%m-%d') IS NULL))
        OR (NULLIF(completed_date, '') IS NOT NULL AND (NOT regexp_full_match(completed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                       OR try_strptime(completed_date, '%Y-%m-%d') IS NULL)) AS bad_date,
        NULLIF(quiz_score, '') IS NOT NULL
        AND NOT regexp_full_match(trim(quiz_score, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS bad_score,
        CASE WHEN regexp_full_match(trim(NULLIF(quiz_score, ''), ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(quiz_score, ' ') AS DOUBLE) END AS score
    FROM lms_completions
)
SELECT 'null_event_id' AS kind, CAST(count(*) FILTER (WHERE null_event_id) AS BIGINT) AS rows FROM flags
UNION ALL SELECT 'blank_employee', CAST(count(*) FILTER (WHERE blank_employee) AS BIGINT) FROM flags
UNION ALL SELECT 'bad_date', CAST(count(*) FILTER (WHERE bad_date) AS BIGINT) FROM flags
UNION ALL SELECT 'bad_score', CAST(count(*) FILTER (WHERE bad_score) AS BIGINT) FROM flags
UNION ALL SELECT 'score_out_of_range', CAST(count(*) FILTER (WHERE score < 0 OR score > 100) AS BIGINT) FROM flags
UNION ALL SELECT 'redelivery', CAST((SELECT count(*) FROM lms_completions) - (SELECT count(*) FROM d_events) AS BIGINT)
