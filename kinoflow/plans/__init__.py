"""End-to-end jobs: read the tables below a folder, run the operators, write sinks.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns the result as a DataFrame.
"""
