WITH ${publish_backlog}, handled AS (
  SELECT id, outcome, min(rule_id) AS rule_id
  FROM outcomes JOIN (${rule_matches}) USING (id) GROUP BY ALL
)
SELECT rule_id, count(id) AS selected,
       count(id) FILTER (outcome = 'uploaded') AS uploaded,
       count(id) FILTER (outcome = 'missing') AS missing,
       count(id) FILTER (outcome = 'error') AS failed
FROM publish_rules LEFT JOIN handled USING (rule_id) GROUP BY rule_id
