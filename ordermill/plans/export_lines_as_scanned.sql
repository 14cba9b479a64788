-- Every landed line with its file and 1-based line number, as a scan of the files returns them.
SELECT export_file, line_no, line FROM order_exports
