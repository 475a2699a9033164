"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, struct

from touchline.llm.embedding_dedup import group_by_embedding_similarity
from touchline.llm.exact_dedup import group_exact_duplicates
from touchline.llm.language import declared_language, fit_text_model, identify_languages
from touchline.llm.licenses import scan_licenses
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.main_text import extract_main_text
from touchline.llm.mixing import plan_mix
from touchline.llm.nearest import build_index, search_index
from touchline.llm.quality import fit_quality_model, score_quality
from touchline.llm.rule_ensemble import RuleEnsemble
from touchline.llm.sentence_pieces import encode_texts
from touchline.llm.simhash import simhash_groups
from touchline.operators.groups import union_by_name
from touchline.runtime import repartition_if_small
from touchline.sources.tables import read_with_inferred_schema

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. A null id is never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit the quality model on the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        documents,
        read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out()),
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return os.path.join(model_dir, PIECE_MODEL)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices detected in each document, along with the top-ranked one."""
    documents = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scan_licenses(documents).select("doc_id", "license", "dice", "matches")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored = score_quality(documents, quality_model(spark, documents, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    documents = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its character count."""
    pages = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "pages").select(
            "page_id", "url", "html"
        )
    )
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, its group, and whether it represents the group."""
    return group_by_embedding_similarity(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every vector whose id is divisible by 50, excluding the vector itself."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a data mix the same size as the corpus."""
    plan = plan_mix(
        read_with_inferred_schema(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        max_repeats=MAX_REPEATS,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    documents = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encode_texts(documents, piece_model_path(tokenizer_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and count the runs and lines removed."""
    return remove_repeated_lines(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page's main content and of every document.

    Each row has either a page id or a document id. The text model is fitted on the documents outside
    the holdout set. Only pages have markup and a URL.
    """
    documents = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text", "lang"
        )
    )
    pages = repartition_if_small(
        read_with_inferred_schema(spark, data_dir, "pages").select(
            "page_id", "url", "html"
        )
    )
    articles = extract_main_text(
        pages.withColumn("declared_language", declared_language("html"))
    )
    texts = union_by_name([articles, documents.drop("lang")]).withColumn(
        "ids", struct("doc_id", "page_id")
    )
    predictions = identify_languages(
        texts, fit_text_model(documents.filter(~is_held_out())), id_column="ids"
    )
    return predictions.select("ids.*", *predictions.columns[1:])


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: the canonical id, the group size and the text digest."""
    return group_exact_duplicates(
        read_with_inferred_schema(spark, data_dir, "documents")
    )
