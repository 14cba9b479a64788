-- Lines shipped before they were ordered, with the days between.
SELECT Row_ID, Order_ID, Order_Date, Ship_Date, CAST(Order_Date - Ship_Date AS INTEGER) AS days_early
FROM order_lines WHERE Ship_Date < Order_Date
