-- Issues of the people sheet, one row per (distinct sheet row, issue).
WITH rows AS (SELECT string_field_0, string_field_1, count(*) AS copies FROM people GROUP BY ALL),
shared AS (SELECT string_field_1 FROM people WHERE string_field_1 IS NOT NULL GROUP BY 1 HAVING count(DISTINCT string_field_0) > 1),
i AS (
    SELECT r.*, unnest([
        CASE WHEN string_field_1 IS NULL THEN 'null_region' END,
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN string_field_1 IS NOT NULL AND string_field_1 NOT IN (SELECT Region FROM order_lines WHERE Region IS NOT NULL) THEN 'unused_region' END,
        CASE WHEN string_field_1 IN (SELECT string_field_1 FROM shared) THEN 'shared_region' END
    ]) AS issue FROM rows r
)
SELECT string_field_0, string_field_1, issue, copies FROM i WHERE issue IS NOT NULL
