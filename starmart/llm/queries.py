"""Predefined reports, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.html_text import extract_main_text
from starmart.llm.kneser_ney import fit_ngram_model, score_texts
from starmart.llm.language import fit_language_model, identify_language
from starmart.llm.mixing import MixPlan, document_sizes, plan_mix
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.neighbours import find_nearest_neighbours
from starmart.llm.pieces import encode_documents, read_model
from starmart.llm.pii import fit_span_classifiers, tag_personal_data
from starmart.llm.pii_labelers import PII_KINDS
from starmart.llm.shingles import SimilarityConfig

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STEP = 50


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language. 25% are ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, corpus, "lang").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity over five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, corpus), SimilarityConfig(threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the ``certain`` spans."""
    docs = _read_documents(spark, corpus)
    tagged = tag_personal_data(docs, fit_span_classifiers(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return tagged.select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick the document to keep."""
    groups = find_exact_duplicates(_read_documents(spark, corpus))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for every 50th vector id."""
    embeddings = spark.read.parquet(f"{corpus}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), embeddings, 5
    )


def document_perplexities(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a trigram model.

    10% of the documents are ``held_out`` from training.
    """
    docs = _read_documents(spark, corpus).withColumn("held_out", _assign_fold(10) == 0)
    model = fit_ngram_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    mix = plan_standard_mix(_read_documents(spark, corpus, "source"))
    sampled_counts = mix.placements.groupBy("id").agg(
        F.sum("words").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    return mix.documents.join(sampled_counts, "id", "left").select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        concat_ws(",", col("shards").cast("array<string>")).alias("shards"),
    )


def page_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    pages = spark.read.parquet(f"{corpus}/pages.parquet").select(
        "page_id", "url", "html"
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def document_tokens(
    spark: SparkSession, corpus: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    encoded = encode_documents(_read_documents(spark, corpus), read_model(model_path))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same total word count as the input.

    ``SOURCE_WEIGHTS`` are assigned round-robin in order of source name.
    """
    sizes = document_sizes(docs)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return plan_mix(
        sizes, sizes.select("source").distinct().withColumn("weight", weight)
    )


def _read_documents(spark: SparkSession, corpus: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", "text", *more
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
