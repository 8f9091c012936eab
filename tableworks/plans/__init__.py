"""Reports and jobs over the cars, movies, stocks, employee, order and device tables.

Each report is a function of DataFrames; each job is a function of ``(spark, folder)`` that
reads the named Parquet tables of ``folder`` and runs the report. Where a report's result
can be stated in SQL, the module carries that statement as a constant named after it.
"""
