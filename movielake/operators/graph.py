"""Connected clusters of the catalog-to-document link graph.

Nodes are catalog movies and documents; every link naming a document is an edge.  A cluster is
labelled by the smallest movie id it contains (every cluster has a movie, since every edge has
one).  Labels spread by alternating min-propagation over the bipartite graph -- documents take
the smallest label of their movies, movies the smallest label of their documents -- until no
label changes.  Each round is two joins and two aggregations with partial aggregation before
the shuffles, and the labels are checkpointed so the plan does not grow with the rounds.  When
each catalog movie has one link (the catalog id is the link table's key) every cluster is a star
around one document and the labels settle after the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.operators.model import link_targets
from movielake.operators.relational import join_skew_safe
from movielake.session import cut_lineage

MAX_ROUNDS = 10_000


def movie_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(movie_id, cluster)`` for every movie with an edge ``(movie_id, doc_id)``."""
    labels = edges.select("movie_id").distinct().withColumn("cluster", F.col("movie_id"))
    for _ in range(max_rounds):
        doc_labels = (
            join_skew_safe(edges, labels, "movie_id", "inner")
            .groupBy("doc_id")
            .agg(F.min("cluster").alias("cluster"))
        )
        proposed = (
            join_skew_safe(edges, doc_labels, "doc_id", "inner")
            .groupBy("movie_id")
            .agg(F.min("cluster").alias("cluster"))
        )
        updated = cut_lineage(
            labels.join(proposed.withColumnRenamed("cluster", "p"), "movie_id", "left").select(
                "movie_id", F.least("cluster", F.coalesce("p", "cluster")).alias("cluster")
            )
        )
        changed = updated.join(labels.withColumnRenamed("cluster", "old"), "movie_id").where(
            F.col("cluster") != F.col("old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels
    raise RuntimeError(f"link clusters did not settle in {max_rounds} rounds")


def link_clusters(links: DataFrame) -> DataFrame:
    """One row per node of the link graph: ``node_type`` ('movie' or 'doc'), ``node_id``, the
    cluster label and the cluster's numbers of distinct movies and documents."""
    edges = link_targets(links).select("movie_id", "doc_id").distinct()
    labels = movie_labels(edges)
    doc_labels = join_skew_safe(edges, labels, "movie_id", "inner").groupBy("doc_id").agg(
        F.min("cluster").alias("cluster")
    )
    nodes = labels.select(F.lit("movie").alias("node_type"), F.col("movie_id").alias("node_id"), "cluster").unionByName(
        doc_labels.select(F.lit("doc").alias("node_type"), F.col("doc_id").alias("node_id"), "cluster")
    )
    sizes = nodes.groupBy("cluster").agg(
        F.count_if(F.col("node_type") == "movie").alias("n_movies"),
        F.count_if(F.col("node_type") == "doc").alias("n_docs"),
    )
    return join_skew_safe(nodes, sizes, "cluster", "inner").select(
        "node_type", "node_id", "cluster", "n_movies", "n_docs"
    )
