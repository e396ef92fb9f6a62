WITH visit_rows AS (
  SELECT *, v2_pib_8roi - v1_pib_8roi AS amyloid_diff FROM (
    SELECT CAST(reggieid AS VARCHAR) AS reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, 'v1_fa_fx' AS time, v1_fa_fx AS fa_fx, v1_mriage_at_appointment AS age FROM cohort_subjects
    UNION ALL SELECT CAST(reggieid AS VARCHAR) AS reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, 'v2_fa_fx' AS time, v2_fa_fx AS fa_fx, v2_mriage_at_appointment AS age FROM cohort_subjects
    UNION ALL SELECT CAST(reggieid AS VARCHAR) AS reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, 'v3_fa_fx' AS time, v3_fa_fx AS fa_fx, v3_mriage_at_appointment AS age FROM cohort_subjects
    UNION ALL SELECT CAST(reggieid AS VARCHAR) AS reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, 'v4_fa_fx' AS time, v4_fa_fx AS fa_fx, v4_mriage_at_appointment AS age FROM cohort_subjects
    UNION ALL SELECT CAST(reggieid AS VARCHAR) AS reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, 'v5_fa_fx' AS time, v5_fa_fx AS fa_fx, v5_mriage_at_appointment AS age FROM cohort_subjects
  ) WHERE reggieid IS NOT NULL AND sex IS NOT NULL AND apoe4pos IS NOT NULL AND familyhistory IS NOT NULL AND totalyearseducation IS NOT NULL AND readstn IS NOT NULL AND v1_petage_at_appointment IS NOT NULL AND v1_pib_8roi IS NOT NULL AND v2_petage_at_appointment IS NOT NULL AND v2_pib_8roi IS NOT NULL AND fa_fx IS NOT NULL AND age IS NOT NULL
),
visit_table AS (
  SELECT reggieid, sex, apoe4pos, familyhistory, totalyearseducation, readstn, v1_petage_at_appointment, v1_pib_8roi, v2_petage_at_appointment, v2_pib_8roi, time, fa_fx, age - avg(age) OVER () AS age, amyloid_diff FROM visit_rows
)
SELECT reggieid, CAST(substr(time, 2, 1) AS INTEGER) AS visit, fa_fx,
       fa_fx - lag(fa_fx) OVER (PARTITION BY reggieid ORDER BY CAST(substr(time, 2, 1) AS INTEGER), fa_fx) AS fa_fx_change
FROM visit_table
