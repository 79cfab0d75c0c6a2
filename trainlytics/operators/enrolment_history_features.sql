WITH rows_ AS (
    SELECT row_number() OVER () AS id, * FROM enriched WHERE employee_id IS NOT NULL AND enrolled_date IS NOT NULL
),
history AS (
    SELECT r.id,
           count(h.id) AS attempts,
           count(DISTINCT h.skill) AS skills,
           count(h.id) FILTER (WHERE h.completed_date < r.enrolled_date) AS completions,
           avg(h.quiz_score) FILTER (WHERE h.completed_date < r.enrolled_date) AS score,
           avg(h.days_to_complete) FILTER (WHERE h.completed_date < r.enrolled_date) AS days
    FROM rows_ r
    LEFT JOIN rows_ h ON h.employee_id = r.employee_id AND h.enrolled_date < r.enrolled_date AND h.skill IS DISTINCT FROM r.skill
    GROUP BY r.id
)
SELECT r.event_id, r.employee_id, r.course_id, r.enrolled_date, r.completed_date, r.skill, r.department, r.role_title,
       CAST(h.attempts AS BIGINT) AS prior_attempts,
       CAST(h.skills AS BIGINT) AS prior_skills,
       CAST(h.completions AS BIGINT) AS prior_completions,
       h.score AS prior_avg_score,
       h.days AS prior_avg_days,
       CAST(r.completed_date IS NOT NULL AS INTEGER) AS finished
FROM rows_ r JOIN history h ON h.id = r.id
