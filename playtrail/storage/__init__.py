"""Storage for scratch tables, persistent tables and text on any Spark-supported file system."""
