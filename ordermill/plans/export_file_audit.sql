-- Per export file: landing time and lines read, header lines, lines of too many fields, bad values, loaded.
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
per_file AS (
    SELECT export_file, max(landed_at) AS landed_at, count(*) AS lines_read,
        count(*) FILTER (WHERE position('Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,City,State,Country,Postal_Code,Market,Region,Product_ID,Category,Sub_Category,Product_Name,Sales,Quantity,Discount,Profit,Shipping_Cost,Order_Priority' IN line) > 0) AS header_lines
    FROM order_exports GROUP BY export_file
), outcomes AS (
    SELECT export_file,
        count(*) FILTER (WHERE reason = 'too_many_fields') AS too_many_fields,
        count(*) FILTER (WHERE reason = 'bad_value') AS bad_values,
        count(*) FILTER (WHERE reason IS NULL) AS loaded
    FROM classified GROUP BY export_file
)
SELECT p.export_file, p.landed_at, p.lines_read, p.header_lines,
    coalesce(o.too_many_fields, 0) AS too_many_fields, coalesce(o.bad_values, 0) AS bad_values,
    coalesce(o.loaded, 0) AS loaded
FROM per_file p LEFT JOIN outcomes o ON p.export_file = o.export_file
