"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return the ``documents`` schema. This module is part of ``touchline.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from touchline.llm import queries as production
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.mixing import mix_sources
from touchline.llm.quality import filter_by_quality
from touchline.llm.rows import unpack_rows
from touchline.llm.sentence_pieces import encode_texts
from touchline.llm.simhash import drop_near_duplicates
from touchline.runtime import release, short_lived_tables, repartition_if_small
from touchline.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in ``sf_dir``.

    Null text is scored as empty, and long text is not truncated. Identical texts and duplicate rows get
    the same result. All columns are preserved regardless of name. Empty input produces empty output.
    """
    docs = repartition_if_small(docs)
    return filter_by_quality(
        docs,
        production.quality_model(spark, docs, sf_dir),
        production.QUALITY_THRESHOLD,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty. Null and empty texts are unchanged, and long
    texts are scanned in full. Occurrences are ordered by ``doc_id``, nulls last, and duplicate rows are not
    deduplicated against each other. Other columns are preserved. Empty input produces empty output.
    """
    metadata = struct(
        *(
            lit(None).cast("string").alias(name) if name == "text" else name
            for name in docs.columns
        )
    )
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    return unpack_rows(
        deduped_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, using SimHash.

    Documents with no words, including null and empty texts, form one group. Long texts are fingerprinted
    in full. The lowest ``doc_id`` is kept, nulls last, and duplicate rows collapse to one. All columns
    are preserved regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(
        repartition_if_small(docs),
        production.SHINGLE_WORDS,
        production.MAX_BIT_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled rows keep their ID.

    A null source is treated as its own source, and null or empty text counts as zero words. Documents
    are never split, and duplicate rows count towards their source's size. All columns are preserved
    regardless of name. Empty input produces empty output.
    """
    return mix_sources(
        docs, production.SOURCE_WEIGHTS, max_repeats=production.MAX_REPEATS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it as a round-trip check.

    Null or empty text yields no tokens, and long text is not truncated. Duplicate rows are preserved.
    Only ``doc_id``, ``lang`` and ``source`` are passed through. Empty input produces empty output.
    """
    return encode_texts(
        repartition_if_small(docs),
        production.piece_model_path(),
        keep=("doc_id", "lang", "source"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("source_mixing", mix),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_tables(spark) as materialize:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs
