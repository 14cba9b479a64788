-- Export lines that do not contain the 24-name header text.
SELECT export_file, line_no, line FROM order_exports
WHERE position('Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,City,State,Country,Postal_Code,Market,Region,Product_ID,Category,Sub_Category,Product_Name,Sales,Quantity,Discount,Profit,Shipping_Cost,Order_Priority' IN line) = 0
