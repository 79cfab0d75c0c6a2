SELECT r.employee_id, r.completion_rate, m.m_rate AS median_rate,
       CAST(coalesce(r.completion_rate > m.m_rate, false) AS INTEGER) AS high_completer
FROM rated r, feature_medians m
