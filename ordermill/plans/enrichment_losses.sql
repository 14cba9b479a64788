-- Order lines the enrichment drops, by cause, with their distinct orders and sales.
WITH flagged AS (
    SELECT l.*,
        EXISTS (SELECT 1 FROM people p WHERE p.string_field_1 = l.Region) AS has_person,
        EXISTS (SELECT 1 FROM modes m WHERE m.Order_ID = l.Order_ID) AS has_modes
    FROM order_lines l
), caused AS (
    SELECT *, CASE WHEN NOT has_person AND NOT has_modes THEN 'no_person_no_modes'
                   WHEN NOT has_person THEN 'no_person'
                   WHEN NOT has_modes THEN 'no_modes' END AS cause
    FROM flagged
)
SELECT cause, count(*) AS lines, count(DISTINCT Order_ID) AS orders, sum(Sales) AS sales
FROM caused WHERE cause IS NOT NULL GROUP BY cause
