"""Rental listing analytics on Spark.

Turns fetched listing pages into unit rows, cleans daily snapshots, reports new
and changed units, loads a dated unit history, ranks management companies and
neighborhoods, and answers the dashboard's filter and sort requests.
"""

__version__ = "0.1.0"
