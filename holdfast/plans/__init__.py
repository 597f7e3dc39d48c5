"""Jobs and reports, grouped by business area.

Functions that take `(spark, inputs)` are entry points: they read the input tables, run the job and
return its result. Those that write data also take an `output` directory, which defaults to a new one under
the shared directory. All other functions are DataFrame transformations. Each area's `sql` directory holds
plain SQL reference implementations, which the tests compare the jobs against.
"""
