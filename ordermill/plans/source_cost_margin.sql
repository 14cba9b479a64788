-- Cost and margin in 32-bit floats for every grouped enrichment source row, widened through
-- their shortest decimal text.
SELECT DISTINCT l.Order_ID, l.Order_Date, l.Ship_Date, l.Ship_Mode, l.Customer_ID, l.Customer_Name, l.Segment, l.City, l.State, l.Country, l.Postal_Code, l.Market, l.Region, l.Product_ID, l.Category, l.Sub_Category, l.Product_Name, l.Sales, l.Quantity, l.Discount, l.Profit, l.Shipping_Cost, l.Order_Priority, p.string_field_0 AS People,
    CAST(list_filter(list_transform(range(1, 10), lambda p: printf('%.' || p || 'g', CAST(CAST(CAST(l.Sales AS FLOAT) + CAST(l.Profit AS FLOAT) AS FLOAT) AS DOUBLE))),
        lambda s: CAST(s AS FLOAT) = CAST(CAST(l.Sales AS FLOAT) + CAST(l.Profit AS FLOAT) AS FLOAT))[1] AS DOUBLE) AS Cost,
    CAST(list_filter(list_transform(range(1, 10), lambda p: printf('%.' || p || 'g', CAST(CAST(CAST(l.Profit AS FLOAT) / NULLIF(CAST(l.Sales AS FLOAT), 0) AS FLOAT) AS DOUBLE))),
        lambda s: CAST(s AS FLOAT) = CAST(CAST(l.Profit AS FLOAT) / NULLIF(CAST(l.Sales AS FLOAT), 0) AS FLOAT))[1] AS DOUBLE) AS Margin
FROM order_lines l
JOIN people p ON l.Region = p.string_field_1
JOIN modes m ON l.Order_ID = m.Order_ID
