"""Named jobs: each reads a folder of tables and returns a DataFrame (``job(spark, folder)``).

* ``monitoring`` – clean set, enrichment, profiles, row rules and reports over booked payments;
* ``detection``  – sequence rules, the rule catalogue, features, fused scores, anomaly and classifier models;
* ``graph``      – the transfer graph, PageRank, money loops and layering chains;
* ``replication`` – change-log decoding, current state, marts, exports and archives;
* ``quality``    – record validation, orphans, duplicate keys, access decisions;
* ``streams``    – streaming jobs run until the input is drained;
* ``batch``, ``sync`` – file-based monitoring run, CSV export and table synchronisation.

Most jobs carry a SQL statement of the same result (``*_SQL``) used by the tests.
"""
