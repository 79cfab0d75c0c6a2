SELECT r.employee_id,
       coalesce(r.avg_quiz_score, m.m_score) AS avg_quiz_score,
       coalesce(r.avg_days_to_complete, m.m_days) AS avg_days_to_complete,
       r.avg_quiz_score IS NULL AND m.m_score IS NOT NULL AS imputed_score,
       r.avg_days_to_complete IS NULL AND m.m_days IS NOT NULL AS imputed_days
FROM rated r, feature_medians m
