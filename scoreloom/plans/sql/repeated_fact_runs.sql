SELECT score_model_skey, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, CAST(sum(c) - count(*) AS BIGINT) AS n_surplus
FROM (SELECT score_skey, individual_original_skey, organization_skey, score_model_skey, score_segment_skey, ac_product_skey, model_calculation_number, model_score, adjusted_model_score, total_annual_renewal_premium, average_annual_renewal_premium, present_value_future_profit, potential_profit, marketing_cost, marketing_efficiency, pentile_number, auto_quality_score, student_loan_prospect_skey, conversion_score, aum_score, retention_score, retention_pentile, count(*) AS c FROM score_fact GROUP BY ALL) GROUP BY score_model_skey
