"""Query functions that take a SparkSession and a directory of input tables and cover all funds, brokers and dates.

Queries that run a full job write its files and tables to a new directory under ``spark.checkpoint.dir``. To set
the output directory or narrow the scope, call the job in ``afterfill.jobs`` directly.
"""
