"""lakeshop: change-data-capture and retail analytics on Spark.

Snapshots and change streams of an online shop's database become
current-state tables, type-4 dimensions and a sales star schema, with the
business questions answered on top.  See README.md for the jobs and how to
run them.
"""
