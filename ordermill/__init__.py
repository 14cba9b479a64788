"""Loading and enriching retail order data with Spark.

Jobs load CSV export lines into typed order tables (replace, append,
quarantine, incremental, Row_ID upsert, streaming), enrich order lines with
the responsible people and the order's priority and ship mode, and report
on the data's quality and sales. Everything is built from DataFrame
transforms on built-in Spark functions.
"""
