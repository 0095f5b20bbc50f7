"""Reports built on the corpus operators. Each takes a session and a table directory and returns one row per document."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.context_mixing import train_context_mixing_model
from fleetloom.llm.corpus import in_fold, read_table
from fleetloom.llm.exact_dedup import mark_exact_duplicates
from fleetloom.llm.minhash import mark_near_duplicates
from fleetloom.llm.mixing import SourceMix, cyclic_weights
from fleetloom.llm.personal_data import PATTERN_KINDS, detect_pii_spans, train_tagger
from fleetloom.llm.quality import QualityModel, train_quality_model
from fleetloom.llm.starter_labels import starter_labels
from fleetloom.llm.substring_dedup import remove_repeated_passages
from fleetloom.llm.token_files import read_token_files, write_token_files
from fleetloom.llm.tokenizer import get_tokenizer_path
from fleetloom.llm.unigram import with_unigram_scores
from fleetloom.llm.word_bpe import decode_token_ids, encode_texts
from fleetloom.storage.scratch import new_scratch_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_QUALITY_FOLDS = 3
_LANGUAGE_FOLDS = 5


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, treating the document with the largest id as canonical for each text."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII pattern match counts by kind, a digest of those matches, and all detected spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, folder, "documents")
    detections = documents.select(
        "doc_id",
        detect_pii_spans(train_tagger(starter_labels(documents))).alias("found"),
    )
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under the unigram and context-mixing models.

    One of five folds is held out from training for both models.
    """
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", in_fold(_LANGUAGE_FOLDS)
    )
    training = documents.filter("NOT held_out")
    model = train_context_mixing_model(training)
    encoded = documents.select(
        "doc_id", "held_out", "text", model.partial_code().alias("code")
    )
    scores = model.completed(with_unigram_scores(encoded, training))
    context_mixing_cols = {
        "score": -math.log10(2) * F.col("code.bits"),
        "bits_per_byte": F.col("code.bits_per_byte"),
    }
    return scores.withColumns(context_mixing_cols).drop("code")


def train_quality_model_from_folder(documents: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, holding out one of three folds."""
    labels = read_table(documents.sparkSession, folder, "labels").filter(
        ~in_fold(_QUALITY_FOLDS)
    )
    return train_quality_model(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's probability of being high quality and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    score = train_quality_model_from_folder(documents, folder).score()
    scored = documents.select(
        "doc_id", in_fold(_QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards in scratch space, and read back each document's offset, length and checksum."""
    shards_path = new_scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        shards_path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=0,
    )
    return read_token_files(spark, shards_path).select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with at least 75% similarity over five-word shingles, and mark which one to keep."""
    return mark_near_duplicates(read_table(spark, folder, "documents"))


def run_tokenizer_round_trip(documents: DataFrame) -> DataFrame:
    """Return each row's word-BPE token ids, token count, and digests of the ids and the decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    return encode_texts(documents, tokenizer_path).select(
        "doc_id",
        F.expr("length(id_bytes) DIV 4 AS n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(decode_token_ids("id_bytes", tokenizer_path), 256).alias(
            "decoded_sha256"
        ),
        "id_bytes",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's word-BPE token count, with digests of the token ids and the decoded text."""
    return run_tokenizer_round_trip(read_table(spark, folder, "documents")).drop(
        "id_bytes"
    )


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix with a 1.5x corpus budget, cyclic source weights of 5, 2 and 1, and at most two copies per document."""
    return SourceMix(
        documents, cyclic_weights([5, 2, 1]), budget_share=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    plan = build_standard_mix(read_table(spark, folder, "documents")).plan()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
