"""lodgeflow: Spark DataFrame jobs for lodging feeds.

The library reads three raw feeds (a nested amenity feed, listing JSON lines and
room-offer XML units) plus a category mapping and country lookups, and turns them
into categorised, country-coded tables and reports.  Every operator is a
``Column -> Column`` or ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans, prunes and pushes down the whole job.

Sub-packages:

* ``functions``  column expressions (normal forms, tokens, ids, listing fields)
* ``sources``    readers with declared schemas, file sources and sinks
* ``operators``  reusable frame operators (categorisation, country codes, ...)
* ``tables``     catalog tables: recreate, append, overwrite, versions, merge
* ``plans``      end-to-end jobs that read a data folder and return a frame
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "sources", "operators", "tables", "plans", "streaming"]
