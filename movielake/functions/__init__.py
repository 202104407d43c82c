"""Column expressions. Every function maps Columns to a Column built from Spark SQL functions,
so it stays inside whole-stage code generation and needs no Python on the executors."""
