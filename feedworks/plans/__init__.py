"""Domain jobs. Each module holds DataFrame transforms (inputs in, result out) and job entry
points ``name(spark, tables)`` that read the input tables from the folder ``tables``."""
