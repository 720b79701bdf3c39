"""Named queries over a folder of stored tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries connect the operators and jobs to the tables. Anything a query writes goes to a new scratch folder;
to persist a job's outputs, call the job directly with your own paths. Each module has a companion `<module>_sql.py`
with reference DuckDB SQL for the queries that SQL can express, and the tests compare the two.
"""
