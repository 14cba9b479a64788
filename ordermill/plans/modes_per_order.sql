-- Each order's non-NULL mode and priority values joined by commas, ordered by seq then text.
SELECT Order_ID, string_agg(ModePriority, ',' ORDER BY seq, ModePriority) AS ModePriority
FROM modes GROUP BY Order_ID
