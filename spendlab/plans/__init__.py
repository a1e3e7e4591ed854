"""Jobs of (SparkSession, source folder): they read the source tables, run operators and publish results."""
