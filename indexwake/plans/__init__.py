"""Predefined jobs that run on a directory of market data tables.

Every public function in the job modules takes ``(spark, data_dir)`` and returns its result. Jobs
that write output also accept an ``output_dir``; if omitted, they use a new directory on shared
storage and log its path. ``sql/`` contains equivalent reference queries used by the tests.
"""
