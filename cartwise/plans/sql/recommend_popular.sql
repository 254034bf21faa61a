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
popularity AS (
  SELECT product_id, SUM(purchase_count) AS purchase_count,
         CAST(row_number() OVER (ORDER BY SUM(purchase_count) DESC, product_id) AS INTEGER) AS rank
  FROM interactions GROUP BY product_id
),
validated AS (
  SELECT request_id, customer_id,
         CASE WHEN customer_id IS NOT NULL AND m IS NOT NULL THEN 'ok' ELSE 'rejected' END AS status,
         CASE WHEN customer_id IS NOT NULL THEN m END AS model,
         CAST(COALESCE(topn, 10) AS INTEGER) AS topn,
         list_sort(list_distinct(list_filter(COALESCE(ignore_products, []::BIGINT[]), lambda x: x IS NOT NULL))) AS ignore_products,
         "verbose"
  FROM (SELECT *, CASE lower(trim(model_name)) WHEN 'popularity' THEN 'Popularity'
                   WHEN 'content-based' THEN 'Content-Based'
                   WHEN 'collaborative filtering' THEN 'Collaborative Filtering' END AS m
        FROM rec_requests)
)
SELECT v.request_id, v.customer_id,
       CAST(row_number() OVER (PARTITION BY v.request_id ORDER BY p.rank) AS INTEGER) AS rank,
       p.product_id, p.purchase_count AS score
FROM validated v CROSS JOIN popularity p
WHERE v.status = 'ok' AND v.model = 'Popularity' AND NOT list_contains(v.ignore_products, p.product_id)
QUALIFY row_number() OVER (PARTITION BY v.request_id ORDER BY p.rank) <= v.topn
