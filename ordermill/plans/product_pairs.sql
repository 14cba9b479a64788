-- Products that share an order: orders holding both, and the ratio to what chance would give.
WITH held AS (
    SELECT DISTINCT Order_ID, Product_ID FROM order_lines
    WHERE regexp_full_match(rtrim(Order_ID, '-'), '[^-]*-[0-9]*-[0-9]*(-.*)?', 's')
      AND regexp_full_match(rtrim(Product_ID, '-'), '[^-]*-[^-]*-[0-9]*(-.*)?', 's')
), sold AS (SELECT Product_ID, count(*) AS n FROM held GROUP BY 1)
SELECT a.Product_ID AS product_a, b.Product_ID AS product_b, count(*) AS orders,
    count(*) * (SELECT count(DISTINCT Order_ID) FROM held)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.Order_ID = b.Order_ID AND a.Product_ID < b.Product_ID
JOIN sold x ON x.Product_ID = a.Product_ID JOIN sold y ON y.Product_ID = b.Product_ID
GROUP BY 1, 2
