"""ledgerflow: transaction monitoring and change-data replication on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   – reading and writing tables, JSON, CSV, JDBC, change logs and archives;
* ``functions`` – column expressions shared by the operators (UTC time fields, rule predicates, JSON);
* ``operators`` – cleaning, features, rules, windows, graph analysis, models, scoring, change data, quality;
* ``plans``     – named jobs that read a folder of tables and compose the operators;
* ``streaming`` – Structured Streaming versions of the ingest, alerting and replication jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
