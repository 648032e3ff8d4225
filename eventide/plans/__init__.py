"""Jobs over the event feeds. Each job is a function ``(spark, folder) -> DataFrame`` reading the
feeds in ``folder``, next to the DataFrame-level function that does its work and, where SQL can
state the result, a DuckDB query of the same result used by the tests."""
