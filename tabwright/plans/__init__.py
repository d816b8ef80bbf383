"""Jobs for the property, customer, flower and point datasets.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that also
write tables or reports accept an ``output`` directory, which defaults to scratch space.
"""
