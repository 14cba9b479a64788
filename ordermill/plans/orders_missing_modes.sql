-- Orders of the lines with no modes row, and their line counts.
SELECT Order_ID, count(*) AS lines FROM order_lines l
WHERE Order_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM modes m WHERE m.Order_ID = l.Order_ID)
GROUP BY Order_ID
