"""End-to-end jobs that read tables from a data directory and return a DataFrame.

Each job has the signature `(spark, data_dir, **options)`. Jobs that write tables accept
`output_dir`, defaulting to a new directory under `spark.checkpoint.dir`. Run `castnet --help` to
list all jobs.
"""
