"""tessera: Spark DataFrame jobs for ad-log geolocation, regional ad reports,
item-to-item similarity, daily temperature means and word counts.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the scans and pick
join strategies. Whole jobs, which read paths and write outputs, live in
``tessera.plans``; streaming variants live in ``tessera.streaming``.
"""

__version__ = "0.1.0"
