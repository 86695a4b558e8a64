"""ridesnap: Spark jobs for a carpool-listing collector.

The collector polls a ride marketplace several times a day and lands raw
search pages, flat poll snapshots, ride-detail fetch attempts, driver rating
pages, parsed ride files and a thumbnail store.  This package turns those
landed tables into the tables a data team works with: the daily worklist of
trips to enrich, one wide row per ride, the driver, passenger and reviewer
tables, the thumbnails still to download, and monitoring reports on every
step.  Everything is expressed as DataFrame operations so Catalyst plans
the work and it scales with the cluster.

Sub-packages:

* ``functions``  - Column -> Column helpers (id extraction, time parsing,
  ASCII folding, JSON classification).
* ``operators``  - reusable DataFrame -> DataFrame building blocks
  (keep-latest-per-key, flattening, prefix selection, anti joins).
* ``sources``    - declared schemas, table readers and the writers/sinks.
* ``plans``      - the jobs themselves, one module per area.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
