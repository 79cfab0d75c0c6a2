WITH k AS (
    SELECT CASE
             WHEN completed_date IS NOT NULL AND raw_status IS DISTINCT FROM 'completed' THEN 'promoted'
             WHEN raw_status = 'completed' AND completed_date IS NULL THEN 'completed_without_date'
             WHEN raw_status <> 'completed' AND lower(raw_status) = 'completed' THEN 'other_case_completed'
             WHEN raw_status IS NULL AND completed_date IS NULL THEN 'missing_status'
           END AS kind
    FROM clean_completions_rs
)
SELECT kinds.kind, CAST(count(k.kind) AS BIGINT) AS events
FROM (VALUES ('promoted'), ('completed_without_date'), ('other_case_completed'), ('missing_status')) kinds(kind)
LEFT JOIN k ON k.kind = kinds.kind
GROUP BY kinds.kind
