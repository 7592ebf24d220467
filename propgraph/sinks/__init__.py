"""Writers for bulk-import CSV, stored graphs and tables that support upserts.

Writers replace existing output using Spark's overwrite mode on a dataset with a fixed name under the
given folder. They never clear the folder itself.
"""
