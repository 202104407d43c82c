"""movielake: Spark-native ETL that links a movie-ratings catalog to nested movie documents.

The package turns four raw inputs -- a ratings catalog (films, links, ratings, tags), a snapshot
of nested movie documents, daily document changesets and an API response log -- into
analysis-ready tables: a movie dimension, a rating fact table, a rating time dimension and a
search table, plus reports and checks over them.

Layout:

- ``sources``   reading and writing tables (CSV, JSON lines, Parquet, versioned snapshots)
- ``functions`` column expressions (``Column -> Column``), all built from Spark SQL functions
- ``operators`` DataFrame operators (``DataFrame -> DataFrame``)
- ``plans``     jobs of the form ``job(spark, source_dir, ...) -> DataFrame`` that read named
                tables from a folder, compose operators and write their side outputs
- ``streaming`` Structured Streaming jobs over changeset files and the response log
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
