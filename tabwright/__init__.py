"""Profile, clean, split, test and cluster large tables with PySpark."""
