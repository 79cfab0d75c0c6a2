SELECT department,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees_engaged,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completions,
       CASE WHEN count(quiz_score) = 0 THEN NULL
            ELSE sign(sum(CAST(round(quiz_score * 1000000) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(quiz_score * 1000000) AS HUGEINT))) * 10 + count(quiz_score) * 1000000)
                    // (2 * count(quiz_score) * 1000000)) / 10.0 END AS avg_quiz_score
FROM enriched
GROUP BY department
