"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output DataFrame and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.llm.corpus import (
    configure_arrow_batches,
    read_table,
    materialize_to_scratch,
)
from fleetloom.llm.exact_dedup import drop_exact_duplicates
from fleetloom.llm.minhash import drop_near_duplicates
from fleetloom.llm.quality import drop_low_quality
from fleetloom.llm.queries import (
    train_quality_model_from_folder,
    run_tokenizer_round_trip,
    build_standard_mix,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    configure_arrow_batches(spark)
    return drop_low_quality(docs, train_quality_model_from_folder(docs, sf_dir))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    configure_arrow_batches(spark)
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Documents with no words are always kept."""
    configure_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Null is a separate source."""
    configure_arrow_batches(spark)
    return build_standard_mix(docs).rows()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates.

    Returns the token ids as `id_bytes`, the token count, and digests of the ids and the decoded text.
    """
    configure_arrow_batches(spark)
    return run_tokenizer_round_trip(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_per_text),
    ("minhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encode_decode", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
