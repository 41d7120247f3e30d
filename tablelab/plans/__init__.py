"""End-to-end jobs over a folder of tables; each is a function of
``(spark, data_dir)`` that returns a DataFrame."""
