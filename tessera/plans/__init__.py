"""Jobs over one data folder: each reads the tables it needs and returns one report.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the Parquet tables,
plus keyword parameters with the defaults of the workload it stands for.
"""
