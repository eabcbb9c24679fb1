"""Named queries that run the library's reports and jobs on a directory of tables, using standard parameters.

Each takes ``(spark, data_dir)`` and returns a ``DataFrame``. Queries that write output use a new location in the
shared folder; call the job in ``balcao.jobs`` or ``balcao.streaming`` directly to choose the location.

The ``..._SQL`` constant next to a query is its reference implementation in DuckDB SQL. The tests compare the two.
"""
