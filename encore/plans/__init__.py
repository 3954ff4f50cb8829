"""Jobs over a folder of input tables.

Every job takes ``(spark, folder)``: ``folder`` holds the input tables as
``<table>.parquet``.  Jobs return a DataFrame; jobs that store tables write
below the session's shared checkpoint folder and return their report.
"""
