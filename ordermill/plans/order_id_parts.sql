-- Type, year and number parts of each order id that meets a person and a modes row.
WITH ids AS (
    SELECT DISTINCT l.Order_ID FROM order_lines l
    JOIN people p ON l.Region = p.string_field_1
    WHERE l.Order_ID IN (SELECT Order_ID FROM modes)
), parts AS (SELECT Order_ID, string_split(rtrim(Order_ID, '-'), '-') AS s FROM ids)
SELECT Order_ID, s[1] AS OrderType, s[2] AS OrderYear, s[3] AS OrderNumber FROM parts
