"""paystar: payment-transaction analytics on Spark.

Turns flat payment exports into a star schema (a transaction fact, a gap-free
calendar and one bank dimension that serves both the sender and the receiver
role) and provides the analyses, measures, quality checks and report datasets
that sit on top of it.  Every operator takes and returns lazy DataFrames.
"""
