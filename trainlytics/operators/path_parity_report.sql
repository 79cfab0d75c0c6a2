SELECT coalesce(l.employee_id, r.employee_id) AS employee_id,
       CASE WHEN l.k IS NOT NULL THEN l.department ELSE r.department END AS department,
       CASE WHEN l.k IS NOT NULL THEN l.role_title ELSE r.role_title END AS role_title,
       CASE WHEN l.k IS NOT NULL THEN l.skill ELSE r.skill END AS skill,
       CASE WHEN r.k IS NULL THEN 'left_only' WHEN l.k IS NULL THEN 'right_only' ELSE 'both' END AS side,
       l.attempts AS attempts_left, r.attempts AS attempts_right,
       l.skill_completed AS skill_completed_left, r.skill_completed AS skill_completed_right,
       l.best_quiz_score AS best_quiz_score_left, r.best_quiz_score AS best_quiz_score_right,
       l.fastest_days_to_complete AS fastest_days_left, r.fastest_days_to_complete AS fastest_days_right
FROM (SELECT *, 1 AS k FROM coverage) l
FULL OUTER JOIN (SELECT *, 1 AS k FROM coverage_mart) r
  ON l.employee_id IS NOT DISTINCT FROM r.employee_id
 AND l.department IS NOT DISTINCT FROM r.department
 AND l.role_title IS NOT DISTINCT FROM r.role_title
 AND l.skill IS NOT DISTINCT FROM r.skill
WHERE l.k IS NULL OR r.k IS NULL
   OR l.attempts IS DISTINCT FROM r.attempts
   OR l.skill_completed IS DISTINCT FROM r.skill_completed
   OR l.best_quiz_score IS DISTINCT FROM r.best_quiz_score
   OR l.fastest_days_to_complete IS DISTINCT FROM r.fastest_days_to_complete
