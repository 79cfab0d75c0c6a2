SELECT f.employee_id,
       [CAST(d.code AS DOUBLE), CAST(r.code AS DOUBLE), CAST(f.total_attempts AS DOUBLE),
        CAST(f.skills_touched AS DOUBLE), f.avg_quiz_score, f.avg_days_to_complete] AS features,
       f.high_completer
FROM features f
JOIN label_codes d ON d.column_name = 'department' AND d.value IS NOT DISTINCT FROM f.department
JOIN label_codes r ON r.column_name = 'role_title' AND r.value IS NOT DISTINCT FROM f.role_title
