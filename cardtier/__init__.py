"""cardtier: tiered membership lists and mail triage on Apache Spark.

The library turns library-card account tables into disjoint, prioritised
address lists ("tiers"), syncs those lists from CSV reports delivered as mail
attachments, publishes them as versioned snapshots, and labels batch or
streaming mail with the sender's tier, a banner and a Benign / Malicious
classification.

Layout:

* ``functions``  - column expressions (address normalisation, rule tests)
* ``sources``    - table readers with declared schemas, MIME and CSV decoding
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - the four pipelines: profile, extract, sync, triage
* ``streaming``  - Structured Streaming forms of triage and sync
* ``jobs``       - ``(spark, tables_dir) -> DataFrame`` entry points
"""

__version__ = "0.1.0"
