-- Customers by the month of their first order and the months since, over collapsed lines.
WITH c AS (SELECT DISTINCT * EXCLUDE (Row_ID) FROM order_lines WHERE Customer_ID IS NOT NULL AND Order_Date IS NOT NULL),
f AS (SELECT *, date_trunc('month', min(Order_Date) OVER (PARTITION BY Customer_ID))::DATE AS first_month FROM c),
g AS (SELECT first_month, date_diff('month', first_month, Order_Date)::INT AS months_since,
        count(DISTINCT Customer_ID) AS customers, sum(Sales) AS sales FROM f GROUP BY 1, 2)
SELECT first_month, months_since, customers, customers / max(customers) OVER (PARTITION BY first_month) AS share, sales FROM g
