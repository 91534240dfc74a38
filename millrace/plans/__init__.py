"""Table-level jobs: compose the operators into the bronze, silver and gold tables and the reports.

Every public function with the signature ``(spark, source_dir)`` reads the raw extracts below
``source_dir`` and returns one result DataFrame; jobs that must persist a table write it to a
fresh folder below the shared checkpoint root and return what they read back.
"""
