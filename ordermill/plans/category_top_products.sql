-- Ten best-selling products per category over collapsed lines.
WITH c AS (SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM order_lines),
p AS (SELECT Category, Product_ID, coalesce(sum(Sales), 0) AS sales FROM c WHERE Product_ID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY sales DESC, Product_ID) AS rank FROM p)
SELECT Category, CAST(rank AS INTEGER) AS rank, Product_ID, sales FROM r WHERE rank <= 10
