"""The study's analyses.

Each module holds DataFrame-level analyses (taking a records frame and a
column naming) and jobs of ``(spark, base_dir)`` that read the tables of a
data folder and return the result DataFrame without running it.
"""
