"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write output, such as streams or training runs, use a new scratch directory and
return the data written there. The ``*_sql`` modules define equivalent queries in DuckDB SQL;
the tests compare the results of the two.
"""

AREAS = ("feeds", "topic", "streams", "media", "sheets", "dashboard", "classifier")
