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
sizes AS (
  SELECT COUNT(*)::HUGEINT AS n, COUNT(*)::HUGEINT - (3 * COUNT(*)::HUGEINT + 9) // 10 AS n_train FROM interactions
),
cust AS (SELECT customer_id, COUNT(*)::HUGEINT AS nc FROM interactions GROUP BY customer_id),
quota AS (
  SELECT customer_id, (nc * n_train) // n AS q, (nc * n_train) % n AS rem, ('0x' || substr(md5(concat_ws(':', CAST(42 AS VARCHAR), CAST(customer_id AS VARCHAR))), 1, 15))::BIGINT AS hc
  FROM cust, sizes
),
leftover AS (SELECT (SELECT n_train FROM sizes) - SUM(q) AS l FROM quota),
final_quota AS (
  SELECT customer_id,
         q + CASE WHEN row_number() OVER (ORDER BY rem DESC, hc, customer_id) <= (SELECT l FROM leftover)
                  THEN 1 ELSE 0 END AS quota
  FROM quota
),
ordered AS (
  SELECT i.*, row_number() OVER (PARTITION BY customer_id ORDER BY ('0x' || substr(md5(concat_ws(':', CAST(42 AS VARCHAR), CAST(customer_id AS VARCHAR), CAST(product_id AS VARCHAR))), 1, 15))::BIGINT, product_id) AS rn
  FROM interactions i
),
split AS (
  SELECT o.customer_id, o.product_id, o.purchase_count,
         CASE WHEN o.rn <= f.quota THEN 'train' ELSE 'test' END AS split
  FROM ordered o JOIN final_quota f USING (customer_id)
),
train AS (SELECT customer_id, product_id, purchase_count FROM split WHERE split = 'train'),
test AS (SELECT customer_id, product_id, purchase_count FROM split WHERE split = 'test')
SELECT 'raw_lines' AS stage, (SELECT COUNT(*) FROM purchase_log) AS n
UNION ALL SELECT 'lines', (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 'buyers', (SELECT COUNT(DISTINCT customer_id) FROM clean)
UNION ALL SELECT 'eligible_buyers', (SELECT COUNT(*) FROM eligible)
UNION ALL SELECT 'eligible_lines', (SELECT COUNT(*) FROM clean WHERE customer_id IN (SELECT customer_id FROM eligible))
UNION ALL SELECT 'interactions', (SELECT COUNT(*) FROM interactions)
UNION ALL SELECT 'train_rows', (SELECT COUNT(*) FROM split WHERE split = 'train')
UNION ALL SELECT 'test_rows', (SELECT COUNT(*) FROM split WHERE split = 'test')
