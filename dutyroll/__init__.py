"""dutyroll: daily rollups of import-duty waiver applications on Spark.

The package turns transactional snapshots (applications, users, code lookups)
and their change feeds into six daily aggregate tables, keeps those tables
current from the feeds in batch or with Structured Streaming, and computes the
dashboard figures and analyses on top.  Everything is expressed with the
DataFrame API so Catalyst plans the scans, joins and shuffles.

Layout:

* ``sources``    - declared schemas, typed readers, ingestion checks
* ``functions``  - column expressions shared by all jobs (calendar, labels, ...)
* ``operators``  - DataFrame-to-DataFrame building blocks (rollups, changes, reports)
* ``plans``      - runnable jobs over a folder of source tables
* ``streaming``  - Structured Streaming runners for the change feeds
"""

__version__ = "0.1.0"
