-- The order lines themselves: what a JSON round trip must give back.
SELECT * FROM order_lines
