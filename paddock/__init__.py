"""paddock: a PySpark batch and streaming toolkit for historical motor-racing data.

The package turns weekly snapshot archives of landing CSV files into typed, partitioned
Parquet tables, joins them into a wide race-results table, computes season standings and
publishes them as catalog tables.  On top of that pipeline it offers season, career, lap
and pit-stop analytics, data-quality reports, rating and graph algorithms, learned models
and streaming versions of the lap and results jobs.

Every job is a DataFrame program: it declares its plan with Spark's DataFrame API and
leaves the physical strategy to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
