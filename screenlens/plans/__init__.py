"""Job entry points. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write output also take ``output_dir``. Rerunning with the same directory overwrites the previous output;
if it is omitted, the job writes to a new directory under ``spark.screenlens.output.dir``.

Each ``*_sql`` module contains plain DuckDB SQL reference queries for its sibling module's jobs. The tests compare
job results against them.
"""
