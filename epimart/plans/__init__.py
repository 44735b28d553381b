"""Batch jobs.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. A job
that writes also takes ``output_dir``, the root of its warehouse. A ``.sql`` file named after a job
contains the equivalent SQL query; the tests compare their results.
"""
