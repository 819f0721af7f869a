"""tablewash: table-cleaning operators on Spark DataFrames.

Every operator takes and returns DataFrames and is built from native Spark
expressions, so Catalyst sees (and can push down, prune and fuse) all of it.
"""

__version__ = "0.1.0"
