"""Text and web access-log analytics as Spark DataFrame jobs.

Operators are plain functions from DataFrame to DataFrame built from Spark's
own column expressions; sources and sinks are separate, and every path, table
name and connection option is an argument.
"""

__version__ = "0.1.0"
