"""Graph machine learning models built on aggregations and Spark ML."""
