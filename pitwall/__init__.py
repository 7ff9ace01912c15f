"""pitwall: a PySpark analytics engine for a motor-racing results archive.

The archive arrives as dated drops of eight datasets (circuits, races,
constructors, drivers, results, pit_stops, lap_times, qualifying).  pitwall
loads them under declared schemas, upserts them into partitioned Parquet
tables, derives race results, season standings and a scored top-ten table,
and answers dominance, trend, audit and race-statistics questions over them.

Every transformation is a DataFrame -> DataFrame function built from Spark's
built-in operators, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
