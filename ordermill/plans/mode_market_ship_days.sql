-- Mean and largest days from order to shipment per ship mode and market over collapsed lines.
WITH c AS (SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM order_lines)
SELECT Ship_Mode, Market, count(*) AS lines, avg(Ship_Date - Order_Date) AS avg_days,
    CAST(max(Ship_Date - Order_Date) AS INTEGER) AS max_days
FROM c WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL AND Ship_Date >= Order_Date
GROUP BY Ship_Mode, Market
