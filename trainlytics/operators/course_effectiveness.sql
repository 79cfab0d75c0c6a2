SELECT e.course_id,
       any_value(c.target_skill) AS skill,
       CAST(count(*) AS BIGINT) AS enrolments,
       CAST(count(*) FILTER (WHERE e.status = 'completed') AS BIGINT) AS completions,
       count(*) FILTER (WHERE e.status = 'completed') / count(*) AS completion_rate,
       avg(e.quiz_score) AS avg_quiz_score,
       CAST(quantile_cont(e.days_to_complete, 0.5) AS DOUBLE) AS median_days
FROM clean_completions e
LEFT JOIN clean_courses c ON e.course_id = c.course_id
GROUP BY e.course_id
