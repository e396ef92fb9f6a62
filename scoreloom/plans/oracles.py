"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each file in ``sql/`` computes one job's result with the job's routine
parameters, over views named after the source tables.  The SQL is written
independently of the Spark plans, so a match is evidence that both are right.
"""

from __future__ import annotations

from importlib import resources

#: Job name -> SQL file (without ``.sql``) computing the same rows.
REFERENCE_SQL = {
    "campaign_audience": "prospective_audience",
    "product_key_lookup": "product_keys_of_code",
    "score_model_key": "prospective_model_key",
    "profit_factors_as_of": "profit_factors_in_force",
    "marketing_cost_lookup": "special_marketing_costs",
    "contact_economics": "prospective_contact_economics",
    "unpriced_contacts": "prospective_unpriced_contacts",
    "lookup_key_check": "lookup_key_problems",
    "profit_rank_bands": "prospective_profit_bands",
    "score_noncontributory": "noncontributory_score_facts",
    "score_prospective": "prospective_score_facts",
    "score_fact_repair": "repaired_facts",
    "campaign_contact_plan": "ranked_contacts",
    "audience_shift_report": "audience_shift",
    "audience_extract_merge": "current_audience",
    "campaign_answer_tracker": "answers_by_campaign_week",
    "response_history_features": "history_before_campaign",
    "scoring_summary_by_product": "segment_profile_by_product",
    "cohort_dropout_check": "dropout_differences",
    "fact_rerun_check": "repeated_fact_runs",
    "profit_band_balance": "band_shares_by_run",
    "segment_summary": "segment_profile",
    "campaign_drift_report": "campaign_drift",
    "drift_report_two_sided": "campaign_drift_two_sided",
    "drift_report_all_segments": "campaign_drift_all_segments",
    "campaign_scoring_run": "scoring_run_profile",
    "campaign_validation_cycle": "validation_cycle_drift",
    "reactor_readings_load": "typed_readings",
    "reactor_repeated_keys": "repeated_experiment_keys",
    "reactor_unknown_levels": "readings_with_unknown_levels",
    "reactor_mean_profile": "reactor_mean_trajectory",
    "treatment_time_trends": "treatment_time_lines",
    "reactor_time_pivot": "reactor_wide_by_time",
    "reactor_time_correlation": "respiration_day_correlations",
    "biomass_time_correlation": "biomass_day_correlations",
    "treatment_sd": "respiration_cell_spread",
    "factorial_design_matrix": "factorial_design_columns",
    "treatment_cell_counts": "treatment_cell_sizes",
    "cohort_visits_long": "cohort_by_visit",
    "cohort_visit_table": "anisotropy_visit_rows",
    "cohort_subject_list": "subjects_with_visits",
    "visit_change": "anisotropy_visit_change",
    "md_fx_visit_correlation": "diffusivity_visit_correlations",
    "subject_trends": "subject_age_lines",
    "visit_box_summary": "anisotropy_box_stats",
}


def sql_text(file: str) -> str:
    return resources.files("scoreloom.plans").joinpath("sql", f"{file}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {name: sql_text(file) for name, file in REFERENCE_SQL.items()}
