-- Rows, NULL values, token count and repeated values of each order's modes rows.
WITH c AS (
    SELECT Order_ID, count(*) AS mode_rows, count(*) FILTER (WHERE ModePriority IS NULL) AS null_values,
        string_agg(ModePriority, ',' ORDER BY seq, ModePriority) AS mp
    FROM modes GROUP BY Order_ID
), rep AS (
    SELECT Order_ID, max(n) > 1 AS repeated FROM (
        SELECT Order_ID, ModePriority, count(*) AS n FROM modes WHERE ModePriority IS NOT NULL GROUP BY ALL
    ) GROUP BY Order_ID
)
SELECT c.Order_ID, mode_rows, null_values,
    CAST(CASE WHEN mp IS NULL THEN 0 WHEN rtrim(mp, ',') = '' AND mp <> '' THEN 0
         ELSE len(string_split(rtrim(mp, ','), ',')) END AS INTEGER) AS tokens,
    coalesce(rep.repeated, false) AS repeated
FROM c LEFT JOIN rep ON c.Order_ID = rep.Order_ID
