SELECT skill AS value, CAST(count(*) AS BIGINT) AS rows
FROM coverage_mart
WHERE skill IS NOT NULL AND skill NOT IN (SELECT skill FROM accepted_skills)
GROUP BY skill
