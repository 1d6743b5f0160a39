"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables, reports or models also take an ``output_dir``. Rerunning with the same directory reuses or
resumes existing output. If it is omitted, they write to a temporary directory that exists for the lifetime of the
application. Jobs that take ``requests`` process those rows instead of the ``cook_requests`` table.
"""
