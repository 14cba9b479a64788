-- Non-empty, non-header line texts found in more than one export file.
SELECT line, count(DISTINCT export_file) AS files, count(*) AS copies,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM order_exports
WHERE line <> '' AND position('Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,City,State,Country,Postal_Code,Market,Region,Product_ID,Category,Sub_Category,Product_Name,Sales,Quantity,Discount,Profit,Shipping_Cost,Order_Priority' IN line) = 0
GROUP BY line HAVING count(DISTINCT export_file) > 1
