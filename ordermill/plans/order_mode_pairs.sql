-- Region-matched order lines paired with every modes row of their order.
SELECT l.*, p.string_field_0, p.string_field_1, m.ModePriority, m.seq
FROM order_lines l
JOIN people p ON l.Region = p.string_field_1
JOIN modes m ON l.Order_ID = m.Order_ID
