"""ridelake: a bike-share lakehouse on Apache Spark.

Landing CSV sources (riders, stations, trips, payments) and zipped trip
archives are carried through bronze and silver tables into a gold star
schema, and business questions about ride time and spending are answered
over that star as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions: parsing, date and time keys, ages, geometry
* ``sources``    landing reads, zipped archives, safe table and path writes
* ``operators``  star builders, table contracts, calendar series, graph and learning jobs
* ``plans``      business questions, audits and the bronze/silver/gold pipeline
* ``streaming``  Structured Streaming versions of the ingest and the counters
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
