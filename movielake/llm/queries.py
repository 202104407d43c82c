"""Jobs over a folder of corpus tables: each takes (spark, source_dir) and returns a DataFrame.

``documents`` has ``doc_id, text, lang, source``, ``pages`` has ``page_id, url, html`` and
``labels`` has ``doc_id, quality, toxic``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.llm import exact_dedup, fingerprint, jaccard_join, katz, language_id, lexical_search, packing, quality, source_mix, warc

from movielake.llm import personal_data as personal_data_spans


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Number of the part, 0 to ``parts - 1``, that a document belongs to by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = _table(spark, source_dir, "documents")
    dictionaries = language_id.train_dictionaries(docs.filter(_fold(3) != 1))
    found = language_id.identify(docs, dictionaries)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "confident")


def balanced_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return source_mix.mix_sources(_table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document that stays for each document, by equal text."""
    return exact_dedup.deduplicate(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every tokenised document in the training sequences."""
    pieces = packing.tokenize(_table(spark, source_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives written from all pages hold for each page when read back."""
    records = warc.archive_pages(spark, _table(spark, source_dir, "pages")).filter("kind = 'record'")

    def page(urn: str) -> Column:
        return F.element_at(F.split(urn, ":"), -1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of nearly equal documents for every document."""
    return jaccard_join.link_similar(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is accepted."""
    scored = quality.score_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return scored.select("doc_id", "lang", "perplexity", "limit", "accepted")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    return fingerprint.compare_versions(_table(spark, source_dir, "documents"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    return katz.score_texts(_table(spark, source_dir, "documents"), _fold(5) == 1)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: exact matches counted by kind, and all spans as text."""
    docs = _table(spark, source_dir, "documents")
    found = personal_data_spans.find_personal_data(docs, personal_data_spans.train(docs))
    exact = F.filter("spans", lambda s: s["exact"])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform(exact, lambda s: s["kind"])
    others = [(kind, F.size(F.array_remove(kinds, kind))) for kind in personal_data_spans.KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for kind, n in others]
    return found.select("doc_id", *counts, F.sha2(text(exact), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
