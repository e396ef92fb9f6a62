SELECT reggieid, 1 AS visit, v1_mriage_at_appointment AS mri_age, v1_fa_fx AS fa_fx, v1_fa_cgh_r AS fa_cgh_r, v1_md_cgh_l AS md_cgh_l, v1_md_fx AS md_fx FROM cohort_subjects
UNION ALL SELECT reggieid, 2 AS visit, v2_mriage_at_appointment AS mri_age, v2_fa_fx AS fa_fx, v2_fa_cgh_r AS fa_cgh_r, v2_md_cgh_l AS md_cgh_l, v2_md_fx AS md_fx FROM cohort_subjects
UNION ALL SELECT reggieid, 3 AS visit, v3_mriage_at_appointment AS mri_age, v3_fa_fx AS fa_fx, v3_fa_cgh_r AS fa_cgh_r, v3_md_cgh_l AS md_cgh_l, v3_md_fx AS md_fx FROM cohort_subjects
UNION ALL SELECT reggieid, 4 AS visit, v4_mriage_at_appointment AS mri_age, v4_fa_fx AS fa_fx, v4_fa_cgh_r AS fa_cgh_r, v4_md_cgh_l AS md_cgh_l, v4_md_fx AS md_fx FROM cohort_subjects
UNION ALL SELECT reggieid, 5 AS visit, v5_mriage_at_appointment AS mri_age, v5_fa_fx AS fa_fx, v5_fa_cgh_r AS fa_cgh_r, v5_md_cgh_l AS md_cgh_l, CAST(NULL AS DOUBLE) AS md_fx FROM cohort_subjects
