-- Category, sub-category and number parts of each product id on a line that meets a person and a modes row.
WITH ids AS (
    SELECT DISTINCT l.Product_ID FROM order_lines l
    JOIN people p ON l.Region = p.string_field_1
    WHERE l.Order_ID IN (SELECT Order_ID FROM modes)
), parts AS (SELECT Product_ID, string_split(rtrim(Product_ID, '-'), '-') AS s FROM ids)
SELECT Product_ID, s[1] AS CategoryID, s[2] AS SubCategoryID, s[3] AS ProductNumber FROM parts
