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
),
rows AS (
  SELECT h.*, c.transaction_id IS NOT NULL AS matched,
         c.transaction_id IS NOT NULL AND (c.customer_id <> h.customer_id OR c.product_id <> h.product_id) AS mismatched
  FROM holdout_rows h LEFT JOIN clean c ON c.transaction_id = h.row_index
),
cross_pairs AS (
  SELECT COUNT(*) AS n FROM (SELECT customer_id, product_id FROM holdout_rows GROUP BY 1, 2
                             HAVING bool_or(split_name = 'train') AND bool_or(split_name = 'test'))
),
per AS (
  SELECT split_name, COUNT(*) AS n_rows, COUNT(DISTINCT (customer_id, product_id)) AS n_pairs,
         SUM(CASE WHEN NOT matched THEN 1 ELSE 0 END) AS n_unmatched, SUM(CASE WHEN mismatched THEN 1 ELSE 0 END) AS n_mismatched
  FROM rows GROUP BY split_name
  UNION ALL
  SELECT 'all', COUNT(*), COUNT(DISTINCT (customer_id, product_id)),
         SUM(CASE WHEN NOT matched THEN 1 ELSE 0 END), SUM(CASE WHEN mismatched THEN 1 ELSE 0 END)
  FROM rows
)
SELECT split_name, n_rows, n_pairs, n_rows - n_pairs AS n_repeated, (SELECT n FROM cross_pairs) AS n_cross_pairs,
       CAST(n_unmatched AS BIGINT) AS n_unmatched, CAST(n_mismatched AS BIGINT) AS n_mismatched FROM per
