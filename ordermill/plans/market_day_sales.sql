-- Lines, sales and profit per order day and market over collapsed lines.
WITH c AS (SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM order_lines)
SELECT Order_Date, Market, count(*) AS lines, sum(Sales) AS sales, sum(Profit) AS profit
FROM c GROUP BY Order_Date, Market
