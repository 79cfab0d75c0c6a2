SELECT department AS raw_department,
       CASE WHEN NULLIF(trim(department, ' '), '') IS NULL THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(trim(department, ' ')), ' '),
                                                lambda w: upper(w[1]) || w[2:]), ' ') END AS department,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM hris_employees
GROUP BY 1
