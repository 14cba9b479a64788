-- Every order line paired with each people row of its region (exact text).
SELECT l.*, p.string_field_0, p.string_field_1
FROM order_lines l JOIN people p ON l.Region = p.string_field_1
