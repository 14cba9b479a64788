-- One row per distinct order_lines row.
SELECT DISTINCT * FROM order_lines
