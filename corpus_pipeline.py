"""Turn raw documents into training tokens: filter by language, deduplicate, mix and tokenize.

Every stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve their input columns, regardless of name, and all return empty output for empty input. Texts
are never truncated. From the second stage on, rows with a null ``doc_id`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.documents import filter_documents_by_id
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language import UNDETERMINED, fit_language_model, predict_language
from starmart.llm.mixing import apply_mix
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.pieces import encode_documents, read_model
from starmart.llm.queries import plan_standard_mix
from starmart.runtime.scratch import materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot identify.

    Drops null texts, texts with no letters, and texts for which no language reaches
    ``MIN_LANGUAGE_SCORE``. A missing label does not exclude a document, unless all are unlabelled.
    """
    prediction = predict_language("text", fit_language_model(docs))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null and blank texts count as duplicates of each other. Identical rows are kept once.
    """
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle overlap.

    Texts with no words are all kept. Identical rows are kept once.
    """
    return filter_documents_by_id(docs, find_near_duplicates(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share, then shuffle them.

    Null counts as a separate source, texts with no words are dropped, and identical rows count once.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by decoding. Null text yields no ids."""
    return encode_documents(docs, read_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
