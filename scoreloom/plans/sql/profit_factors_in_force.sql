SELECT * FROM (
  SELECT DISTINCT product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment, ppf_amount, effective_date
  FROM profit_factors WHERE family = 'ACC' AND effective_date <= DATE '2016-08-05'
) QUALIFY effective_date = max(effective_date) OVER (PARTITION BY product_code_lookup_ppf, gendermfu_lookup_ppf, automated_payment_flag, ppf_general, organizationppfsegment)
