"""Jobs: each report or table is a function of ``(spark, tables_dir, **parameters)`` that reads the
landed tables and returns a DataFrame; reference SQL for tests sits beside the job."""
