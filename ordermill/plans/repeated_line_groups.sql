-- Lines repeated apart from Row_ID, with copies and distinct Row_IDs.
SELECT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority, count(*) AS copies, count(DISTINCT Row_ID) AS row_ids
FROM order_lines GROUP BY ALL HAVING count(*) > 1
