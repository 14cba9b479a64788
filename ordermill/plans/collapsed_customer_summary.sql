-- Per customer over collapsed lines: orders, lines, sales, first and last order date.
WITH c AS (SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM order_lines)
SELECT Customer_ID, count(DISTINCT Order_ID) AS orders, count(*) AS lines, sum(Sales) AS sales,
    min(Order_Date) AS first_order, max(Order_Date) AS last_order
FROM c GROUP BY Customer_ID
