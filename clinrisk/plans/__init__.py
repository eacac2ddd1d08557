"""Whole jobs, and one function per published query taking ``(spark, tables_dir)``."""
