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
pairs AS (
  SELECT customer_id, product_id, SUM(COALESCE(purchase_count, 0)) AS purchase_count,
         MIN(transaction_id) AS first_transaction_id, COUNT(*) AS n_lines
  FROM clean GROUP BY customer_id, product_id
),
eligible AS (
  SELECT customer_id, COUNT(*) AS n_products FROM pairs GROUP BY customer_id HAVING COUNT(*) >= 5
),
interactions AS (
  SELECT customer_id, product_id, purchase_count, first_transaction_id
  FROM pairs WHERE customer_id IN (SELECT customer_id FROM eligible)
),
catalog AS (
  SELECT product_id, d.prod_name, d.prod_cat, d.prod_attr, first_transaction_id
  FROM (SELECT product_id, arg_min(struct_pack(prod_name := prod_name, prod_cat := prod_cat, prod_attr := prod_attr),
                                   transaction_id) AS d, MIN(transaction_id) AS first_transaction_id
        FROM clean GROUP BY product_id)
),
popularity AS (
  SELECT product_id, SUM(purchase_count) AS purchase_count,
         CAST(row_number() OVER (ORDER BY SUM(purchase_count) DESC, product_id) AS INTEGER) AS rank
  FROM interactions GROUP BY product_id
)
SELECT e.customer_id, CAST(row_number() OVER (PARTITION BY e.customer_id ORDER BY p.rank) AS INTEGER) AS rank,
       p.product_id, p.purchase_count, c.prod_name, c.prod_cat, c.prod_attr
FROM eligible e CROSS JOIN popularity p
JOIN catalog c ON c.product_id = p.product_id
WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.customer_id = e.customer_id AND i.product_id = p.product_id)
QUALIFY row_number() OVER (PARTITION BY e.customer_id ORDER BY p.rank) <= 10
