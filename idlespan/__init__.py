"""idlespan: open/closed status history from dated activity logs, on Spark.

``sources`` turns tables into activity logs, ``operators`` builds gaps, histories and
counts from them, ``sinks`` writes and maintains results, ``streaming`` keeps them current
as rows arrive, and ``plans`` holds ready-made jobs over the shop tables.
"""
