"""Whole jobs over a folder of benchmark tables; each takes ``(spark, root)``."""
