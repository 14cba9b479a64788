-- The enrichment of warehouse lines and loaded export rows together.
WITH kept AS (
    SELECT export_file, line_no, line, landed_at FROM order_exports
    WHERE position('Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,City,State,Country,Postal_Code,Market,Region,Product_ID,Category,Sub_Category,Product_Name,Sales,Quantity,Discount,Profit,Shipping_Cost,Order_Priority' IN line) = 0
), split AS (
    SELECT *, CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM kept
), classified AS (
    SELECT *, CASE WHEN len(f) > 24 THEN 'too_many_fields'
                   WHEN CASE WHEN NOT (f[1] IS NULL OR f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'Row_ID' WHEN NOT (f[3] IS NULL OR f[3] = '' OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL)) THEN 'Order_Date' WHEN NOT (f[4] IS NULL OR f[4] = '' OR (regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(f[4], '%Y-%m-%d') IS NOT NULL)) THEN 'Ship_Date' WHEN NOT (f[19] IS NULL OR f[19] = '' OR (regexp_full_match(f[19], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[19] AS DOUBLE) IS NOT NULL)) THEN 'Sales' WHEN NOT (f[20] IS NULL OR f[20] = '' OR (regexp_full_match(f[20], '[+-]?[0-9]+') AND TRY_CAST(f[20] AS BIGINT) IS NOT NULL)) THEN 'Quantity' WHEN NOT (f[21] IS NULL OR f[21] = '' OR (regexp_full_match(f[21], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[21] AS DOUBLE) IS NOT NULL)) THEN 'Discount' WHEN NOT (f[22] IS NULL OR f[22] = '' OR (regexp_full_match(f[22], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[22] AS DOUBLE) IS NOT NULL)) THEN 'Profit' WHEN NOT (f[23] IS NULL OR f[23] = '' OR (regexp_full_match(f[23], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[23] AS DOUBLE) IS NOT NULL)) THEN 'Shipping_Cost' END IS NOT NULL THEN 'bad_value' END AS reason,
              CASE WHEN len(f) <= 24 THEN CASE WHEN NOT (f[1] IS NULL OR f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) THEN 'Row_ID' WHEN NOT (f[3] IS NULL OR f[3] = '' OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL)) THEN 'Order_Date' WHEN NOT (f[4] IS NULL OR f[4] = '' OR (regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(f[4], '%Y-%m-%d') IS NOT NULL)) THEN 'Ship_Date' WHEN NOT (f[19] IS NULL OR f[19] = '' OR (regexp_full_match(f[19], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[19] AS DOUBLE) IS NOT NULL)) THEN 'Sales' WHEN NOT (f[20] IS NULL OR f[20] = '' OR (regexp_full_match(f[20], '[+-]?[0-9]+') AND TRY_CAST(f[20] AS BIGINT) IS NOT NULL)) THEN 'Quantity' WHEN NOT (f[21] IS NULL OR f[21] = '' OR (regexp_full_match(f[21], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[21] AS DOUBLE) IS NOT NULL)) THEN 'Discount' WHEN NOT (f[22] IS NULL OR f[22] = '' OR (regexp_full_match(f[22], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[22] AS DOUBLE) IS NOT NULL)) THEN 'Profit' WHEN NOT (f[23] IS NULL OR f[23] = '' OR (regexp_full_match(f[23], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f[23] AS DOUBLE) IS NOT NULL)) THEN 'Shipping_Cost' END END AS "column"
    FROM split
),
loaded AS (
    SELECT CAST(NULLIF(f[1], '') AS BIGINT) AS Row_ID,
        f[2] AS Order_ID,
        CAST(try_strptime(NULLIF(f[3], ''), '%Y-%m-%d') AS DATE) AS Order_Date,
        CAST(try_strptime(NULLIF(f[4], ''), '%Y-%m-%d') AS DATE) AS Ship_Date,
        f[5] AS Ship_Mode,
        f[6] AS Customer_ID,
        f[7] AS Customer_Name,
        f[8] AS Segment,
        f[9] AS City,
        f[10] AS State,
        f[11] AS Country,
        f[12] AS Postal_Code,
        f[13] AS Market,
        f[14] AS Region,
        f[15] AS Product_ID,
        f[16] AS Category,
        f[17] AS Sub_Category,
        f[18] AS Product_Name,
        CAST(NULLIF(f[19], '') AS DOUBLE) AS Sales,
        CAST(NULLIF(f[20], '') AS BIGINT) AS Quantity,
        CAST(NULLIF(f[21], '') AS DOUBLE) AS Discount,
        CAST(NULLIF(f[22], '') AS DOUBLE) AS Profit,
        CAST(NULLIF(f[23], '') AS DOUBLE) AS Shipping_Cost,
        f[24] AS Order_Priority,
        export_file, line_no
    FROM classified WHERE reason IS NULL
),
tokens AS (
    SELECT Order_ID, string_agg(ModePriority, ',' ORDER BY seq, ModePriority) AS mp
    FROM modes GROUP BY Order_ID
),
lines AS (
    SELECT DISTINCT Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment,
        City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category,
        Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority
    FROM (SELECT Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM order_lines UNION ALL SELECT Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, City, State, Country, Postal_Code, Market, Region, Product_ID, Category, Sub_Category, Product_Name, Sales, Quantity, Discount, Profit, Shipping_Cost, Order_Priority FROM loaded) AS both_sources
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
