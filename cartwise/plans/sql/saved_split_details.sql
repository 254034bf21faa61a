WITH raw_distinct AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchase_log
),
clean AS (
  SELECT transaction_id, CAST(customer_id AS BIGINT) AS customer_id, product_id, purchase_count,
         prod_name, prod_cat,
         CASE WHEN prod_attr IS NULL OR prod_attr IN ('', 'NA') THEN 'MISC' ELSE prod_attr END AS prod_attr,
         purchased_at
  FROM raw_distinct
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND NOT isinf(customer_id)
    AND product_id IS NOT NULL
)
SELECT h.row_index AS transaction_id, h.purchase_count, c.customer_id, c.product_id, c.prod_name, c.prod_cat,
       c.prod_attr, h.split_name
FROM holdout_rows h LEFT JOIN clean c ON c.transaction_id = h.row_index
