"""Exam-result analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` work on any DataFrame,
``sources`` reads and writes tables, ``streaming`` updates tables from streaming feeds, and ``plans``
combines them into predefined jobs over the exam tables.
"""

__version__ = "0.1.0"
