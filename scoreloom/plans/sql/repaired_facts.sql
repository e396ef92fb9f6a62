-- Scoring runs appended k times, with k the greatest common divisor of how often their rows occur, come back once.
WITH counted AS (SELECT *, count(*) AS m FROM score_fact GROUP BY ALL),
sizes AS (SELECT score_model_skey, list(DISTINCT m) AS ms FROM counted GROUP BY score_model_skey),
times AS (SELECT score_model_skey, list_reduce(ms, lambda a, b: gcd(a, b)) AS k FROM sizes)
SELECT c.* EXCLUDE (m) FROM counted c JOIN times t USING (score_model_skey), range(c.m // t.k)
