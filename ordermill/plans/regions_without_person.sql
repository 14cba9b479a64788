-- Line regions that equal no people region, with their lines and distinct orders.
SELECT Region, count(*) AS lines, count(DISTINCT Order_ID) AS orders
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.string_field_1 = l.Region)
GROUP BY Region
