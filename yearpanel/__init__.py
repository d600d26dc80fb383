"""Yearly panel analytics on Spark.

Loads yearly offence statistics delivered per reporting area (cases and
suspects files), types and validates them, merges releases into one panel per
(area, offence key, year), and derives series selections, peak-scaled trend
curves, quality reports and exports. Every job is a lazy DataFrame plan built
from native Spark expressions.
"""

__version__ = "0.1.0"
