"""A flight punctuality warehouse on Apache Spark.

Transforms raw flight records, airline and airport directories and hourly weather into a star schema that can be
loaded incrementally, audited, and queried as a cube. The README describes the jobs and the layout.
"""

__version__ = "0.1.0"
