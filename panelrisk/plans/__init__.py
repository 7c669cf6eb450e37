"""Jobs: compositions of operators over the input tables, each taking ``(spark, folder)``."""
