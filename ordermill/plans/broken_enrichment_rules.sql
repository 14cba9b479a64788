-- One row per (order line, broken rule) for ids and measures that would fail enrichment.
WITH s AS (
    SELECT Row_ID, Order_ID, Product_ID, Sales, Profit,
        CASE WHEN Order_ID IS NULL THEN NULL WHEN rtrim(Order_ID, '-') = '' AND Order_ID <> '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(Order_ID, '-'), '-') END AS o,
        CASE WHEN Product_ID IS NULL THEN NULL WHEN rtrim(Product_ID, '-') = '' AND Product_ID <> '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(Product_ID, '-'), '-') END AS p
    FROM order_lines
), r AS (
    SELECT Row_ID, Order_ID, Product_ID, unnest([
        CASE WHEN Order_ID IS NULL THEN 'order_id_missing' END,
        CASE WHEN len(o) < 3 THEN 'order_id_short' END,
        CASE WHEN (coalesce(o[2], '') <> '' AND NOT regexp_full_match(o[2], '[0-9]+'))
              OR (coalesce(o[3], '') <> '' AND NOT regexp_full_match(o[3], '[0-9]+')) THEN 'order_number_bad' END,
        CASE WHEN Product_ID IS NULL THEN 'product_id_missing' END,
        CASE WHEN len(p) < 3 THEN 'product_id_short' END,
        CASE WHEN coalesce(p[3], '') <> '' AND NOT regexp_full_match(p[3], '[0-9]+') THEN 'product_number_bad' END,
        CASE WHEN Sales IS NULL THEN 'sales_missing' END,
        CASE WHEN Profit IS NULL THEN 'profit_missing' END
    ]) AS rule FROM s
)
SELECT Row_ID, Order_ID, Product_ID, rule FROM r WHERE rule IS NOT NULL
