"""spokewise: bike-share trip analytics as Spark DataFrame jobs.

The package turns monthly trip archives, a station information feed and
neighbourhood polygons into hourly demand profiles, station rankings within
each neighbourhood, and reports in JSON, GeoJSON, Parquet or a SQL table.

Layout:

* ``functions``  column expressions (calendar parts, name cleaning, geometry)
* ``sources``    readers for trip tables, archives, CSV files, feeds, zones
* ``operators``  DataFrame -> DataFrame transforms (joins, profiles, ranks)
* ``sinks``      report writers that read their output back
* ``plans``      composed jobs: prepare, summarize, publish, ingest, refresh
* ``streaming``  Structured Streaming versions of the counting jobs
* ``jobs``       one function per job that reads a folder of tables
"""

__version__ = "0.1.0"
