"""Job entry points.

Each public function takes ``(spark, data_dir)``, reads the input tables in that directory and returns
its result. Jobs that write output also take ``output_dir``. Rerunning with the same directory overwrites
the previous output, or resumes a streaming job. If ``output_dir`` is omitted, jobs write to a new
directory under ``spark.checkpoint.dir``.
"""
