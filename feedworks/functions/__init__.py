"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs),
so they run inside whole-stage code generation."""
