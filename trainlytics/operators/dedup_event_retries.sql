SELECT s.event_id, s.employee_id, s.course_id, s.enrolled_date, CAST(g.n AS BIGINT) AS grain_rows,
       s.completed_date, s.quiz_score, s.raw_status
FROM clean_completions_rs s
JOIN (SELECT event_id, employee_id, course_id, enrolled_date, count(*) AS n FROM v_events GROUP BY ALL) g
  ON s.event_id IS NOT DISTINCT FROM g.event_id AND s.employee_id IS NOT DISTINCT FROM g.employee_id
 AND s.course_id IS NOT DISTINCT FROM g.course_id AND s.enrolled_date IS NOT DISTINCT FROM g.enrolled_date
