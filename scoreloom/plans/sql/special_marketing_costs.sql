SELECT prod_code, score_segment_skey, mktcost, sa_cost_pm, variable_cost_pb FROM score_segment WHERE cost_code = '430' AND family = 'ACC' AND campaign_group = 201712
