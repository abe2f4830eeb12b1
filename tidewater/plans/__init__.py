"""Ready-made jobs. Each public job is a function ``(spark, folder)`` that reads the
named tables from ``folder`` and returns a DataFrame. Jobs whose result can be stated
in SQL carry that SQL as a module constant beside them, used to check them."""
