"""tidemark: keep checked, queryable history of a table extracted again every day.

The library turns repeated full extracts of a product catalog into a Type 2
slowly changing dimension and a timestamp snapshot, answers point-in-time
questions from them, runs data-quality assertions and a quality gate, and backs
tables up and restores them. Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the work and Spark runs it on the cluster.

Packages:

* ``functions``  column expressions (cleaning, money, keys, time)
* ``sources``    reading and writing tables and CSV extract files
* ``operators``  cleaning, history, assertions, gate, analytics
* ``plans``      the catalog jobs: one function per report or daily step
* ``streaming``  Structured Streaming jobs over the price-change feed and files
"""

__version__ = "0.1.0"
