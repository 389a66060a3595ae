"""starwash: cleaning and entity resolution for star-schema tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column``
builders, with I/O kept at the edges:

* ``starwash.functions``  column expressions (text standardisation, dates)
* ``starwash.operators``  fact cleaning, key remapping, similarity joins,
  dimension canonicalisation and data-quality reports
* ``starwash.sources``    table scans, a versioned publish store, job
  cursors, snapshots and the nested quote feed
* ``starwash.plans``      end-to-end jobs over a folder of tables
* ``starwash.streaming``  Structured Streaming versions of the fact jobs
"""

__version__ = "0.1.0"
