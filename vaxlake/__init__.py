"""vaxlake: a PySpark engine for cleaning, landing and analysing immunisation records.

The library is a set of ``DataFrame -> DataFrame`` operators (``vaxlake.operators``)
built from native Spark expressions (``vaxlake.functions``), readers and lake
writers (``vaxlake.sources``), batch jobs that wire them to a folder of source
tables (``vaxlake.plans``) and Structured Streaming jobs (``vaxlake.streaming``).
"""

__version__ = "0.1.0"
