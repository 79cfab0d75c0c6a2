WITH dated AS (
    SELECT *, least(coalesce(enrolled_date, completed_date), coalesce(completed_date, enrolled_date)) AS begins
    FROM enriched WHERE enrolled_date IS NOT NULL OR completed_date IS NOT NULL
),
outcomes AS (SELECT *, coalesce(completed_date, begins) AS known FROM dated),
months AS (
    SELECT CAST(date_trunc('month', begins) AS DATE) AS month FROM outcomes
    UNION
    SELECT CAST(date_trunc('month', known) AS DATE) FROM outcomes
)
SELECT m.month, o.employee_id, o.department, o.role_title, o.skill,
       CAST(max(CASE WHEN o.status = 'completed' AND o.known < m.month + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS INTEGER) AS skill_completed,
       max(o.quiz_score) FILTER (WHERE o.known < m.month + INTERVAL 1 MONTH) AS best_quiz_score,
       CAST(min(o.days_to_complete) FILTER (WHERE o.known < m.month + INTERVAL 1 MONTH) AS INTEGER) AS fastest_days_to_complete,
       CAST(count(*) AS BIGINT) AS attempts
FROM months m JOIN outcomes o ON o.begins < m.month + INTERVAL 1 MONTH
GROUP BY ALL
