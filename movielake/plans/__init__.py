"""Jobs of the form ``job(spark, source_dir, ...) -> DataFrame``: they read named tables from a
source folder, compose operators and write their side outputs."""
