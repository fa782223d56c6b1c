"""Business jobs, one module per domain.  ``run_*`` functions take
``(spark, data_dir)``, read the tables they need and return a DataFrame."""
