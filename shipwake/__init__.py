"""Spark jobs for historical ship-log observations and their archive catalogs.

Subpackages:
  functions  - Column -> Column helpers (number and time parsing, titles, geometry)
  sources    - readers for raw log files, catalog lines, search pages and tables
  operators  - DataFrame -> DataFrame building blocks
  plans      - the named jobs, each a function of (spark, data_dir)
  sinks      - writers for the job outputs
  streaming  - incremental versions of the ingest and status jobs
"""

__version__ = "0.1.0"
