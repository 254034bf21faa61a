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
catalog AS (
  SELECT product_id, d.prod_name, d.prod_cat, d.prod_attr, first_transaction_id
  FROM (SELECT product_id, arg_min(struct_pack(prod_name := prod_name, prod_cat := prod_cat, prod_attr := prod_attr),
                                   transaction_id) AS d, MIN(transaction_id) AS first_transaction_id
        FROM clean GROUP BY product_id)
),
test AS (SELECT DISTINCT customer_id, product_id FROM holdout_rows WHERE split_name = 'test'),
train_saved AS (SELECT DISTINCT customer_id, product_id FROM holdout_rows WHERE split_name = 'train'),
interactions AS (SELECT DISTINCT customer_id, product_id FROM holdout_rows WHERE product_id IN (SELECT product_id FROM catalog)),
saved_pop AS (SELECT product_id, SUM(purchase_count) AS purchase_count FROM holdout_rows GROUP BY 1),
numbered AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS idx FROM catalog),
p_total AS (SELECT COUNT(*) AS p FROM catalog),
bought_n AS (SELECT customer_id, COUNT(*) AS nb FROM interactions GROUP BY customer_id),
test_pairs AS (
  SELECT DISTINCT t.customer_id, t.product_id, (SELECT p FROM p_total) - COALESCE(b.nb, 0) AS pool
  FROM test t LEFT JOIN bought_n b USING (customer_id)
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
),
pop_scored AS (
  SELECT c.*, CASE WHEN t.customer_id IS NULL THEN p.purchase_count END AS score
  FROM candidates c LEFT JOIN saved_pop p ON p.product_id = c.candidate_id
  LEFT JOIN train_saved t ON t.customer_id = c.customer_id AND t.product_id = c.candidate_id
),
positions AS (
  SELECT s.customer_id, s.test_product_id AS product_id,
         CAST(CASE WHEN MAX(CASE WHEN s.is_test AND s.score IS NOT NULL THEN 1 ELSE 0 END) = 1
              THEN SUM(CASE WHEN NOT s.is_test AND s.score IS NOT NULL AND
                              (round(s.score, 9) > round(o.own, 9) OR (round(s.score, 9) = round(o.own, 9)
                               AND s.candidate_id < s.test_product_id)) THEN 1 ELSE 0 END)
              ELSE -1 END AS INTEGER) AS position
  FROM pop_scored s
  JOIN (SELECT customer_id, test_product_id, MAX(CASE WHEN is_test THEN score END) AS own
        FROM pop_scored GROUP BY 1, 2) o USING (customer_id, test_product_id)
  GROUP BY 1, 2
),
hits AS (
  SELECT customer_id, product_id, position, position >= 0 AND position < 5 AS hit_at_5,
         position >= 0 AND position < 10 AS hit_at_10 FROM positions
),
per_customer AS (
  SELECT customer_id, SUM(hit_at_5::BIGINT) AS hits_at_5, SUM(hit_at_10::BIGINT) AS hits_at_10,
         COUNT(*) AS interacted_count,
         SUM(hit_at_5::BIGINT) / COUNT(*) AS recall_at_5, SUM(hit_at_10::BIGINT) / COUNT(*) AS recall_at_10
  FROM hits GROUP BY customer_id
)
SELECT 'Popularity' AS model_name, SUM(hits_at_5) / SUM(interacted_count) AS recall_at_5,
       SUM(hits_at_10) / SUM(interacted_count) AS recall_at_10, SUM(interacted_count)::BIGINT AS n_test_rows
FROM per_customer
