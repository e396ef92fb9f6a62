WITH subjects AS (
  SELECT DISTINCT ON (reggieid) *, CASE
    WHEN coalesce(v5_mriage_at_appointment, v5_fa_fx, v5_fa_cgh_r, v5_md_cgh_l) IS NOT NULL THEN 5
    WHEN coalesce(v4_mriage_at_appointment, v4_fa_fx, v4_fa_cgh_r, v4_md_cgh_l, v4_md_fx) IS NOT NULL THEN 4
    WHEN coalesce(v3_mriage_at_appointment, v3_fa_fx, v3_fa_cgh_r, v3_md_cgh_l, v3_md_fx) IS NOT NULL THEN 3
    WHEN coalesce(v2_mriage_at_appointment, v2_fa_fx, v2_fa_cgh_r, v2_md_cgh_l, v2_md_fx) IS NOT NULL THEN 2 ELSE 1 END AS last_visit
  FROM cohort_subjects
), long AS (
  UNPIVOT (SELECT last_visit, COLUMNS('^v[1-4]_(mriage_at_appointment|fa_fx|fa_cgh_r|md_cgh_l|md_fx)$')::DOUBLE FROM subjects)
  ON COLUMNS(* EXCLUDE last_visit) INTO NAME source VALUE x
), marked AS (SELECT source[4:] AS measure, source[2]::INTEGER AS visit, last_visit > source[2]::INTEGER AS stayed, x FROM long),
sums AS (
  SELECT measure, visit, count(*) FILTER (stayed) AS n_stayed, count(*) FILTER (NOT stayed) AS n_left,
    avg(x) FILTER (stayed) AS mean_stayed, avg(x) FILTER (NOT stayed) AS mean_left,
    sqrt((var_samp(x) FILTER (stayed) + var_samp(x) FILTER (NOT stayed)) / 2) AS spread
  FROM marked GROUP BY ALL
)
SELECT * EXCLUDE spread, (mean_left - mean_stayed) / nullif(spread, 0) AS std_diff FROM sums
