"""Job entry points: functions of (spark, data_dir) that read the tables and return a DataFrame.

Jobs with a report date take `as_of`. Jobs that write output take `out_dir`; see `JobOutputs`.
The `sql` directory holds plain SQL reference implementations that the tests compare against.
"""
