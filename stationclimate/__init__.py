"""Monthly weather-station records on Spark.

Reads raw station text files in bulk, keeps each station's latest fetch as
its current record, builds and checks a normalised set of tables, and
computes climate summaries for one station or a whole network.
"""

__version__ = "0.1.0"
