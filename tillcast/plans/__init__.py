"""Built-in queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read back from it.
Each topic has a subpackage whose `.sql` files contain the reference SQL for its queries; see `definitions`.
"""
