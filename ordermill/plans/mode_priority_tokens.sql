-- Priority (token 1) and ship mode (token 2) of each order's concatenated values.
WITH c AS (
    SELECT Order_ID, string_agg(ModePriority, ',' ORDER BY seq, ModePriority) AS mp
    FROM modes GROUP BY Order_ID
), s AS (SELECT Order_ID, string_split(rtrim(mp, ','), ',') AS t FROM c)
SELECT Order_ID, t[1] AS Sub_Priority, t[2] AS Sub_Mode FROM s
