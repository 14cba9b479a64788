-- Customer ids with more than one exact name spelling, names in code-point order.
WITH n AS (
    SELECT Customer_ID, list(DISTINCT Customer_Name ORDER BY Customer_Name) AS names
    FROM order_lines WHERE Customer_ID IS NOT NULL AND Customer_Name IS NOT NULL GROUP BY Customer_ID
)
SELECT n.Customer_ID, n.names, count(*) AS lines
FROM n JOIN order_lines l ON l.Customer_ID = n.Customer_ID
WHERE len(n.names) > 1 GROUP BY n.Customer_ID, n.names
