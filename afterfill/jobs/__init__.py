"""End-to-end batch jobs. Each takes inputs, an output folder and a scope, and returns the data it stored or delivered.

Under the output folder, ``tables`` contains the stored tables and ``logs`` the records each run rejected or flagged.
A rerun overwrites only the rows and files within its scope.
"""
