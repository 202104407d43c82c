"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests."""
