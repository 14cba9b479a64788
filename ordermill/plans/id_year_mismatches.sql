-- Lines whose id year (digits only) differs from the order date's year.
WITH s AS (SELECT Row_ID, Order_ID, Order_Date, string_split(rtrim(Order_ID, '-'), '-')[2] AS y FROM order_lines)
SELECT Row_ID, Order_ID, Order_Date, CAST(y AS BIGINT) AS id_year FROM s
WHERE Order_Date IS NOT NULL AND regexp_full_match(y, '[0-9]+') AND CAST(y AS BIGINT) <> year(Order_Date)
