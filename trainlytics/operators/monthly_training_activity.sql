WITH enrol AS (
    SELECT date_trunc('month', enrolled_date) AS month, CAST(count(*) AS BIGINT) AS enrolments,
           CAST(count(DISTINCT employee_id) AS BIGINT) AS learners
    FROM clean_completions WHERE enrolled_date IS NOT NULL GROUP BY 1
),
done AS (
    SELECT date_trunc('month', completed_date) AS month, CAST(count(*) AS BIGINT) AS completions
    FROM clean_completions WHERE status = 'completed' AND completed_date IS NOT NULL GROUP BY 1
)
SELECT CAST(coalesce(enrol.month, done.month) AS DATE) AS month,
       coalesce(enrol.enrolments, 0) AS enrolments,
       coalesce(done.completions, 0) AS completions,
       coalesce(enrol.learners, 0) AS learners
FROM enrol FULL OUTER JOIN done ON enrol.month = done.month
