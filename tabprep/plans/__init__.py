"""Jobs: each reads the tables under a root folder and returns a result DataFrame.

Every job takes ``(spark, root)``; ``root`` holds one Parquet table per
name (``treatment_records.parquet``, ``allergy_terms.parquet``, ...).
"""
