"""Batch jobs: each ``job(spark, source_dir)`` reads the source tables of one
folder, runs the operators and returns the result as a DataFrame. Jobs that
write (lake tables, CSV, snapshots) write under a fresh folder inside the
session's shared folder and return what they wrote, read back."""
