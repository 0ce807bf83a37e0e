"""Table-level operators: ``DataFrame -> DataFrame`` transformations."""
