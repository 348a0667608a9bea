"""Ready-to-run jobs for a web shop dataset.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also accept
a `destination`, which defaults to temporary storage that lasts for the application's lifetime. Jobs expressible
in plain SQL have an adjacent `<job>.sql` reference query in DuckDB's dialect, and the tests compare the results.
"""
