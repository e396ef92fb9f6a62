WITH rows AS (
  SELECT 'v1_fa_fx' AS time, apoe4pos, familyhistory, v1_fa_fx AS v FROM cohort_subjects WHERE v1_fa_fx IS NOT NULL
  UNION ALL SELECT 'v2_fa_fx' AS time, apoe4pos, familyhistory, v2_fa_fx AS v FROM cohort_subjects WHERE v2_fa_fx IS NOT NULL
  UNION ALL SELECT 'v3_fa_fx' AS time, apoe4pos, familyhistory, v3_fa_fx AS v FROM cohort_subjects WHERE v3_fa_fx IS NOT NULL
  UNION ALL SELECT 'v4_fa_fx' AS time, apoe4pos, familyhistory, v4_fa_fx AS v FROM cohort_subjects WHERE v4_fa_fx IS NOT NULL
  UNION ALL SELECT 'v5_fa_fx' AS time, apoe4pos, familyhistory, v5_fa_fx AS v FROM cohort_subjects WHERE v5_fa_fx IS NOT NULL
),
q AS (
  SELECT time, apoe4pos, familyhistory, CAST(count(*) AS BIGINT) AS n,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM rows GROUP BY ALL
),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         (SELECT min(r.v) FROM rows r WHERE r.time = q.time AND r.apoe4pos IS NOT DISTINCT FROM q.apoe4pos AND r.familyhistory IS NOT DISTINCT FROM q.familyhistory AND r.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         (SELECT max(r.v) FROM rows r WHERE r.time = q.time AND r.apoe4pos IS NOT DISTINCT FROM q.apoe4pos AND r.familyhistory IS NOT DISTINCT FROM q.familyhistory AND r.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q
)
SELECT w.*, (SELECT CAST(count(*) AS BIGINT) FROM rows r WHERE r.time = w.time AND r.apoe4pos IS NOT DISTINCT FROM w.apoe4pos AND r.familyhistory IS NOT DISTINCT FROM w.familyhistory AND (r.v < w.lower_whisker OR r.v > w.upper_whisker)) AS n_outliers
FROM w
