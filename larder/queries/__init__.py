"""Built-in queries. Each takes a session and a folder of exports and returns a DataFrame.

The folder holds `<table>.parquet` for the tables that a query needs, and `<table>_next.parquet` for
the next delivery. A query that writes data takes an `output` folder and can be rerun against the same
one: it adds a version to the store there, or writes to a new `<output>/<time>`. Without an `output`, it uses a
temporary folder under `spark.checkpoint.dir` that is deleted when the application exits.
"""
