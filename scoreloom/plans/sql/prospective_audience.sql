WITH 
audience AS (
  SELECT * FROM scoring_extract
  WHERE campaign_group = 201712
    AND ac_product_skey IN (SELECT ac_product_skey FROM product_keys WHERE campaign_group = 201712 AND product_code IN ('CUS2', 'PRS2'))
)
SELECT * FROM audience
