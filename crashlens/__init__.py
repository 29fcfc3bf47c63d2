"""crashlens: traffic-incident analytics on Apache Spark.

Reads raw delimited incident exports and a structured incident feed, cleans
times and quantities, reports incidents by locality, vehicle type and weather,
and segments them with k-means, as DataFrame jobs that scale out on Spark.
"""

__version__ = "0.1.0"
