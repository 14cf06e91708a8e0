"""orderflow: order, user and event data jobs expressed as Spark DataFrame plans.

The package is organised by what a module touches:

* ``sources``   reading tables, topics and JDBC stores with declared schemas;
* ``functions`` column expressions (text, codes, time, JSON events);
* ``operators`` DataFrame-to-DataFrame transforms (reports, checks, normalization, ...);
* ``plans``     jobs with side effects (clustered layouts, snapshots, loads, appends);
* ``streaming`` Structured Streaming ingestion and live aggregates;
* ``jobs``      one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
