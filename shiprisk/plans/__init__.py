"""Jobs: each reads a folder of tables and returns (or writes) one result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the product's defaults.
"""
