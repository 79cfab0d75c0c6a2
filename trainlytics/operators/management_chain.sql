WITH RECURSIVE people AS (
    SELECT employee_id, manager_id FROM clean_employees WHERE employee_id IS NOT NULL
),
walk(start_id, cur, depth, path) AS (
    SELECT employee_id, employee_id, 0, [employee_id] FROM people
    UNION ALL
    SELECT w.start_id, p.manager_id, w.depth + 1, list_append(w.path, p.manager_id)
    FROM walk w JOIN people p ON p.employee_id = w.cur
    WHERE p.manager_id IS NOT NULL AND p.manager_id <> p.employee_id
      AND p.manager_id IN (SELECT employee_id FROM people)
      AND NOT list_contains(w.path, p.manager_id)
),
last_step AS (
    SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path
    FROM walk GROUP BY start_id
),
classified AS (
    SELECT l.start_id, l.cur, l.depth,
           CASE WHEN p.manager_id IS NULL OR p.manager_id = p.employee_id THEN 'ok'
                WHEN p.manager_id NOT IN (SELECT employee_id FROM people) THEN 'broken'
                ELSE 'cycle' END AS status
    FROM last_step l JOIN people p ON p.employee_id = l.cur
)
SELECT start_id AS employee_id,
       CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS top_manager_id,
       CAST(CASE WHEN status = 'cycle' THEN NULL ELSE depth END AS INTEGER) AS depth,
       status
FROM classified
