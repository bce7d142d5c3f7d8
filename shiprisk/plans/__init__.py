"""Jobs over the order tables. Each job takes a session and the folder that
holds the tables (``<base>/<table>.parquet``) and returns a DataFrame; jobs
that persist a table write it below the session's shared checkpoint folder.
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant so that tests can compare the two."""
