-- Line regions that miss a person only by case or surrounding spaces.
WITH r AS (SELECT DISTINCT string_field_1 AS pr FROM people WHERE string_field_1 IS NOT NULL),
per AS (SELECT Region, count(*) AS lines FROM order_lines WHERE Region IS NOT NULL GROUP BY Region)
SELECT per.Region, min(r.pr) AS matched_region, per.lines
FROM per JOIN r ON lower(trim(per.Region, ' ')) = lower(trim(r.pr, ' '))
WHERE per.Region NOT IN (SELECT pr FROM r)
GROUP BY per.Region, per.lines
