-- Rows, sales, profit and profit ratio of enriched lines per category code and order year.
WITH enriched AS (
WITH tokens AS (
    SELECT Order_ID, string_agg(ModePriority, ',' ORDER BY seq, ModePriority) AS mp
    FROM modes GROUP BY Order_ID
),
lines AS (
    SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment,
        City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category,
        Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority
    FROM order_lines
),
sheet AS (
    SELECT DISTINCT string_field_0 AS People, string_field_1 AS person_region
    FROM people WHERE string_field_1 IS NOT NULL
),
joined AS (
    SELECT l.*, s.People, t.mp,
        string_split(rtrim(t.mp, ','), ',') AS tk,
        string_split(rtrim(l.Order_ID, '-'), '-') AS oid,
        string_split(rtrim(l.Product_ID, '-'), '-') AS pid,
        CAST(l.Sales AS FLOAT) + CAST(l.Profit AS FLOAT) AS cost_f,
        CAST(l.Profit AS FLOAT) / NULLIF(CAST(l.Sales AS FLOAT), 0) AS margin_f
    FROM lines l
    JOIN sheet s ON l.Region = s.person_region
    JOIN tokens t ON l.Order_ID = t.Order_ID
)
SELECT Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country,
    Market, Region, Category, Sub_Category, Product_Name, Sales, Postal_Code, Quantity, Discount,
    Profit, Shipping_Cost, Order_Priority, People,
    oid[1] AS OrderType,
    CAST(NULLIF(oid[2], '') AS BIGINT) AS OrderYear,
    CAST(NULLIF(oid[3], '') AS BIGINT) AS OrderNumber,
    pid[1] AS CategoryID,
    pid[2] AS SubCategoryID,
    CAST(NULLIF(pid[3], '') AS BIGINT) AS ProductNumber,
    tk[1] AS Sub_Priority,
    tk[2] AS Sub_Mode,
    CAST(list_filter(list_transform(range(1, 10), lambda p: printf('%.' || p || 'g', CAST(cost_f AS DOUBLE))),
        lambda s: CAST(s AS FLOAT) = cost_f)[1] AS DOUBLE) AS Cost,
    CAST(list_filter(list_transform(range(1, 10), lambda p: printf('%.' || p || 'g', CAST(margin_f AS DOUBLE))),
        lambda s: CAST(s AS FLOAT) = margin_f)[1] AS DOUBLE) AS Margin
FROM joined
)
SELECT CategoryID, OrderYear, count(*) AS rows, sum(Sales) AS sales, sum(Profit) AS profit,
    sum(Profit) / NULLIF(sum(Sales), 0) AS profit_ratio
FROM enriched GROUP BY CategoryID, OrderYear
