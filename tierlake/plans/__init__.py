"""The platform's jobs: each builds one table from the exported tables.

Job functions named after their table take ``(spark, root)``, where ``root``
is the folder of the exports, and return the table as a DataFrame.  The
DataFrame-level building blocks they compose are public too, so a scheduler
can feed them from lake tables instead of exports.
"""
