WITH RECURSIVE people AS (
    SELECT employee_id, manager_id FROM clean_employees WHERE employee_id IS NOT NULL
),
walk(person, manager, links, seen) AS (
    SELECT employee_id, manager_id, 1, [employee_id] FROM people WHERE manager_id IS NOT NULL
    UNION ALL
    SELECT w.person, p.manager_id, w.links + 1, list_append(w.seen, w.manager)
    FROM walk w JOIN people p ON p.employee_id = w.manager
    WHERE p.manager_id IS NOT NULL AND NOT list_contains(w.seen, w.manager)
),
below AS (
    SELECT manager, person, min(links) AS links FROM walk WHERE manager <> person GROUP BY manager, person
),
progress AS (
    SELECT employee_id, max(skill_completed) AS best, sum(skill_completed) AS done FROM coverage GROUP BY employee_id
)
SELECT b.manager AS manager_id,
       CAST(count(*) AS BIGINT) AS people,
       CAST(max(b.links) AS INTEGER) AS levels,
       CAST(count(*) FILTER (WHERE p.best = 1) AS BIGINT) AS completing_people,
       CAST(coalesce(sum(p.done), 0) AS BIGINT) AS skills_completed
FROM below b LEFT JOIN progress p ON p.employee_id = b.person
GROUP BY b.manager
