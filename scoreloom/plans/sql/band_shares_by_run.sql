WITH runs AS (SELECT DISTINCT score_model_skey, campaign_group FROM score_models),
bands AS (
  SELECT m.campaign_group, f.score_model_skey, f.pentile_number, count(*) AS n_contacts, avg(f.present_value_future_profit) AS avg_pvfp
  FROM score_fact f JOIN runs m ON f.score_model_skey = m.score_model_skey
  GROUP BY m.campaign_group, f.score_model_skey, f.pentile_number
)
SELECT CAST(campaign_group AS INTEGER) AS campaign_group, score_model_skey, pentile_number, n_contacts,
       n_contacts / sum(n_contacts) OVER (PARTITION BY score_model_skey) AS share, avg_pvfp
FROM bands
