"""Column lists and schemas of the order relations.

Every column is nullable. ``order_lines`` is the 24-column shape shared by the
warehouse table and the CSV exports; ``enriched`` is the 32-column result of
the enrichment jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 order_lines columns, in table and CSV-header order.
ORDER_COLUMNS = [
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID",
    "Customer_Name", "Segment", "City", "State", "Country", "Postal_Code", "Market",
    "Region", "Product_ID", "Category", "Sub_Category", "Product_Name", "Sales",
    "Quantity", "Discount", "Profit", "Shipping_Cost", "Order_Priority",
]

# The header line of an export file: the column names joined by commas.
CSV_HEADER = ",".join(ORDER_COLUMNS)

_ORDER_TYPES = {
    "Row_ID": T.LongType(),
    "Order_Date": T.DateType(),
    "Ship_Date": T.DateType(),
    "Sales": T.DoubleType(),
    "Quantity": T.LongType(),
    "Discount": T.DoubleType(),
    "Profit": T.DoubleType(),
    "Shipping_Cost": T.DoubleType(),
}

ORDER_LINES = T.StructType(
    [T.StructField(c, _ORDER_TYPES.get(c, T.StringType()), True) for c in ORDER_COLUMNS]
)

# Order columns that identify a line apart from its loader-given Row_ID.
LINE_KEY_COLUMNS = [c for c in ORDER_COLUMNS if c != "Row_ID"]

# The 32 enriched columns, in output order, with their table types.
ENRICHED = T.StructType([
    T.StructField("Order_Date", T.DateType()),
    T.StructField("Ship_Date", T.DateType()),
    T.StructField("Ship_Mode", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Customer_Name", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Market", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Sub_Category", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
    T.StructField("Sales", T.DoubleType()),
    T.StructField("Postal_Code", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Discount", T.DoubleType()),
    T.StructField("Profit", T.DoubleType()),
    T.StructField("Shipping_Cost", T.DoubleType()),
    T.StructField("Order_Priority", T.StringType()),
    T.StructField("People", T.StringType()),
    T.StructField("OrderType", T.StringType()),
    T.StructField("OrderYear", T.LongType()),
    T.StructField("OrderNumber", T.LongType()),
    T.StructField("CategoryID", T.StringType()),
    T.StructField("SubCategoryID", T.StringType()),
    T.StructField("ProductNumber", T.LongType()),
    T.StructField("Sub_Priority", T.StringType()),
    T.StructField("Sub_Mode", T.StringType()),
    T.StructField("Cost", T.DoubleType()),
    T.StructField("Margin", T.DoubleType()),
])

ENRICHED_COLUMNS = ENRICHED.fieldNames()

# Id parts that the table form stores as integers and the JSON form as text.
NUMBER_PARTS = ["OrderYear", "OrderNumber", "ProductNumber"]

# The enrichment as written to JSON: number parts stay text.
ENRICHED_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name in NUMBER_PARTS else f.dataType)
     for f in ENRICHED.fields]
)

# The enrichment as a table partitioned by order month (``yyyy-MM`` of Order_Date).
ORDER_MONTH = "order_month"
ENRICHED_BY_MONTH = T.StructType(ENRICHED.fields + [T.StructField(ORDER_MONTH, T.StringType())])

PEOPLE = T.StructType([
    T.StructField("string_field_0", T.StringType()),
    T.StructField("string_field_1", T.StringType()),
])

MODES = T.StructType([
    T.StructField("Order_ID", T.StringType()),
    T.StructField("ModePriority", T.StringType()),
    T.StructField("seq", T.IntegerType()),
])

# One line of a landing file, as scanned.
EXPORT_LINES = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# A loaded export row: the order columns plus where the line came from.
LOADED_EXPORTS = T.StructType(
    ORDER_LINES.fields
    + [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
)


def all_text(schema: T.StructType) -> T.StructType:
    """The same field names with every type replaced by string."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
