"""The workflows, one module per domain. Each module holds DataFrame -> DataFrame jobs, thin
``*_job(spark, root)`` wrappers that read the input tables from a data folder, and, where a query's
result can be stated in SQL, that SQL as a constant named after what it computes."""
