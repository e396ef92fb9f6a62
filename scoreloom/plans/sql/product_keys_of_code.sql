SELECT DISTINCT ac_product_skey FROM product_keys WHERE campaign_group = 201712 AND product_code = 'PRS2'
