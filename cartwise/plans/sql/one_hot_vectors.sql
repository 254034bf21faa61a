WITH codes AS (
  SELECT 'product_id' AS "column", CAST(v AS VARCHAR) AS value,
         CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT product_id AS v FROM labelled_buys)
  UNION ALL
  SELECT 'prod_cat', v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER)
  FROM (SELECT DISTINCT prod_cat AS v FROM labelled_buys)
  UNION ALL
  SELECT 'prod_attr', v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER)
  FROM (SELECT DISTINCT prod_attr AS v FROM labelled_buys)
),
coded AS (
  SELECT l.*, a.code AS product_code, b.code AS cat_code, c.code AS attr_code
  FROM labelled_buys l
  JOIN codes a ON a."column" = 'product_id' AND a.value IS NOT DISTINCT FROM CAST(l.product_id AS VARCHAR)
  JOIN codes b ON b."column" = 'prod_cat' AND b.value IS NOT DISTINCT FROM l.prod_cat
  JOIN codes c ON c."column" = 'prod_attr' AND c.value IS NOT DISTINCT FROM l.prod_attr
),
freq AS (
  SELECT "column", code, n_rows,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, CAST(code AS VARCHAR)) - 1 AS INTEGER) AS "index",
         COUNT(*) OVER (PARTITION BY "column") AS levels
  FROM (SELECT 'product_id' AS "column", product_code AS code, COUNT(*) AS n_rows FROM coded GROUP BY 2
        UNION ALL SELECT 'prod_cat', cat_code, COUNT(*) FROM coded GROUP BY 2
        UNION ALL SELECT 'prod_attr', attr_code, COUNT(*) FROM coded GROUP BY 2)
),
onehot AS (
  SELECT c.customer_id, c.product_id, c.buy,
         CAST(fp.levels - 1 AS INTEGER) AS product_width, CAST(CASE WHEN fp."index" < fp.levels - 1 THEN fp."index" END AS INTEGER) AS product_pos,
         CAST(fc.levels - 1 AS INTEGER) AS cat_width, CAST(CASE WHEN fc."index" < fc.levels - 1 THEN fc."index" END AS INTEGER) AS cat_pos,
         CAST(fa.levels - 1 AS INTEGER) AS attr_width, CAST(CASE WHEN fa."index" < fa.levels - 1 THEN fa."index" END AS INTEGER) AS attr_pos
  FROM coded c
  JOIN freq fp ON fp."column" = 'product_id' AND fp.code = c.product_code
  JOIN freq fc ON fc."column" = 'prod_cat' AND fc.code = c.cat_code
  JOIN freq fa ON fa."column" = 'prod_attr' AND fa.code = c.attr_code
)
SELECT * FROM onehot
