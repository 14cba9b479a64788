-- Lines joined to people and modes, grouped on the 23 line columns and the person,
-- with every joined row's ModePriority concatenated in (seq, text) order.
SELECT l.Order_ID, l.Order_Date, l.Ship_Date, l.Ship_Mode, l.Customer_ID, l.Customer_Name, l.Segment, l.City, l.State, l.Country, l.Postal_Code, l.Market, l.Region, l.Product_ID, l.Category, l.Sub_Category, l.Product_Name, l.Sales, l.Quantity, l.Discount, l.Profit, l.Shipping_Cost, l.Order_Priority, p.string_field_0 AS People,
    string_agg(m.ModePriority, ',' ORDER BY m.seq, m.ModePriority) AS ModePriority
FROM order_lines l
JOIN people p ON l.Region = p.string_field_1
JOIN modes m ON l.Order_ID = m.Order_ID
GROUP BY ALL
