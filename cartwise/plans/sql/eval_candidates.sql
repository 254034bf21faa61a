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
test AS (SELECT customer_id, product_id, purchase_count FROM split WHERE split = 'test'),
numbered AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS idx FROM catalog),
p_total AS (SELECT COUNT(*) AS p FROM catalog),
bought_n AS (SELECT customer_id, COUNT(*) AS nb FROM interactions GROUP BY customer_id),
test_pairs AS (
  SELECT DISTINCT t.customer_id, t.product_id, (SELECT p FROM p_total) - b.nb AS pool
  FROM test t JOIN bought_n b USING (customer_id)
),
draw_idx AS (
  SELECT tp.customer_id, tp.product_id, r.j,
         ('0x' || substr(md5(concat_ws(':', CAST(tp.product_id AS VARCHAR), CAST(r.j AS VARCHAR))), 1, 15))::BIGINT % (SELECT p FROM p_total) AS idx
  FROM (SELECT * FROM test_pairs WHERE pool >= 100) tp CROSS JOIN range(0, 4096) r(j)
),
draws AS (
  SELECT d.customer_id, d.product_id, d.j, nm.product_id AS negative_id
  FROM draw_idx d JOIN numbered nm ON nm.idx = d.idx
),
draws_first AS (
  SELECT d.customer_id, d.product_id, d.negative_id, MIN(d.j) AS j
  FROM draws d ANTI JOIN interactions i ON i.customer_id = d.customer_id AND i.product_id = d.negative_id
  GROUP BY 1, 2, 3
),
negatives_big AS (
  SELECT customer_id, product_id, negative_id,
         row_number() OVER (PARTITION BY customer_id, product_id ORDER BY j) AS sample_rank
  FROM draws_first QUALIFY sample_rank <= 100
),
negatives_small AS (
  SELECT tp.customer_id, tp.product_id, c.product_id AS negative_id,
         row_number() OVER (PARTITION BY tp.customer_id, tp.product_id ORDER BY c.product_id) AS sample_rank
  FROM test_pairs tp JOIN catalog c ON tp.pool < 100
  ANTI JOIN interactions i ON i.customer_id = tp.customer_id AND i.product_id = c.product_id
),
negatives AS (
  SELECT customer_id, product_id, negative_id, CAST(sample_rank AS INTEGER) AS sample_rank FROM negatives_big
  UNION ALL
  SELECT customer_id, product_id, negative_id, CAST(sample_rank AS INTEGER) FROM negatives_small
),
candidates AS (
  SELECT customer_id, product_id AS test_product_id, product_id AS candidate_id, TRUE AS is_test FROM test
  UNION ALL
  SELECT customer_id, product_id, negative_id, FALSE FROM negatives
)
SELECT * FROM candidates
