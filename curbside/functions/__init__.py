"""Column expressions: time keys, scores, geometry and text formatting.

Everything here builds ``pyspark.sql.Column`` objects evaluated inside the
JVM, so they fuse into the surrounding projection or filter.
"""
