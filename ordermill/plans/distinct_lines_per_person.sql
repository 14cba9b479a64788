-- Region-matched lines collapsed per (23 line columns, person).
SELECT DISTINCT l.Order_ID, l.Order_Date, l.Ship_Date, l.Ship_Mode, l.Customer_ID, l.Customer_Name, l.Segment, l.City, l.State, l.Country, l.Postal_Code, l.Market, l.Region, l.Product_ID, l.Category, l.Sub_Category, l.Product_Name, l.Sales, l.Quantity, l.Discount, l.Profit, l.Shipping_Cost, l.Order_Priority, p.string_field_0 AS People
FROM order_lines l JOIN people p ON l.Region = p.string_field_1
