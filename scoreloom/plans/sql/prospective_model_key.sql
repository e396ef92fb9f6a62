SELECT DISTINCT score_model_skey FROM score_models WHERE campaign_group = 201712 AND model_id = 134
