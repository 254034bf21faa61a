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
texts AS (SELECT product_id, concat_ws('', prod_name, prod_attr) AS text FROM catalog),
stops AS (SELECT list(lower(term)) AS s FROM stop_terms),
toks AS (
  SELECT product_id, list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'), lambda x: NOT list_contains(s, x)) AS t
  FROM texts, stops
),
terms_raw AS (
  SELECT product_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks
),
terms AS (SELECT product_id, term, COUNT(*) AS count FROM terms_raw GROUP BY 1, 2),
nprod AS (SELECT COUNT(*) AS n FROM catalog),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, doc_freq,
         ln((1.0 + n) / (1.0 + doc_freq)) + 1 AS idf
  FROM (SELECT term, COUNT(*) AS doc_freq, SUM(count) AS total FROM terms GROUP BY term
        HAVING COUNT(*) >= 0.003 * (SELECT n FROM nprod) AND COUNT(*) <= 0.5 * (SELECT n FROM nprod)
        ORDER BY total DESC, term LIMIT 5000) k, nprod
),
vectors AS (
  SELECT product_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY product_id)) AS weight
  FROM (SELECT t.product_id, t.term, t.count * v.idf AS raw FROM terms t JOIN vocab v USING (term))
),
profiles AS (
  SELECT * FROM (
    SELECT customer_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY customer_id)) AS weight
    FROM (SELECT i.customer_id, v.term, SUM(i.purchase_count * v.weight) / MAX(s.s) AS raw
          FROM interactions i JOIN vectors v USING (product_id)
          JOIN (SELECT customer_id, SUM(purchase_count) AS s FROM interactions GROUP BY 1 HAVING SUM(purchase_count) <> 0) s
            USING (customer_id)
          GROUP BY 1, 2)
  ) WHERE weight <> 0
),
all_scores AS (
  SELECT pc.customer_id, c.product_id, COALESCE(s.score, 0) AS score
  FROM (SELECT DISTINCT customer_id FROM profiles) pc CROSS JOIN catalog c
  LEFT JOIN (SELECT p.customer_id, v.product_id, SUM(p.weight * v.weight) AS score
             FROM profiles p JOIN vectors v USING (term) GROUP BY 1, 2) s
    ON s.customer_id = pc.customer_id AND s.product_id = c.product_id
),
similar_top AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank,
         product_id, score
  FROM all_scores
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) <= 1000
)
SELECT * FROM profiles
