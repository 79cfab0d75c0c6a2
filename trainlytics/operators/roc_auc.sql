WITH pos AS (SELECT score FROM rule_scored WHERE high_completer = 1),
     neg AS (SELECT score FROM rule_scored WHERE high_completer = 0),
     counts AS (SELECT (SELECT count(*) FROM pos) AS p, (SELECT count(*) FROM neg) AS q),
     per_score AS (
         SELECT score, count(*) FILTER (WHERE high_completer = 1) AS np, count(*) FILTER (WHERE high_completer = 0) AS nn
         FROM rule_scored GROUP BY score
     ),
     wins AS (
         SELECT sum(a.np * b.nn * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
         FROM per_score a, per_score b
     )
SELECT CASE WHEN p = 0 OR q = 0 THEN NULL ELSE w / (p * q) END AS auc,
       CAST(p AS BIGINT) AS positives, CAST(q AS BIGINT) AS negatives
FROM counts, wins
