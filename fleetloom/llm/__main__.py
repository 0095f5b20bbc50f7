"""`python -m fleetloom.llm JOB --documents IN --out OUT` applies one corpus operator to a Parquet table."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetloom.llm import (
    context_mixing,
    minhash,
    mixing,
    personal_data,
    quality,
    spot_signatures,
    word_bpe,
)
from fleetloom.llm.corpus import configure_arrow_batches
from fleetloom.llm.exact_dedup import drop_exact_duplicates
from fleetloom.llm.starter_labels import starter_labels
from fleetloom.llm.substring_dedup import remove_repeated_passages
from fleetloom.llm.token_files import write_token_files
from fleetloom.session import build_session
from fleetloom.storage.scratch import scratch_scope

_OPTIONS = {
    "documents": {
        "required": True,
        "help": "Parquet table with doc_id and text, and source for mixing",
    },
    "out": {"required": True, "help": "new folder for the result"},
    "labels": {
        "required": True,
        "help": "Parquet table with doc_id and a label of 0 or 1",
    },
    "spans": {
        "help": "Parquet table of short texts and their spans (default: generated starter labels)"
    },
    "percent": {"type": int, "default": 75, "help": "least similarity of a link"},
    "window": {"type": int, "default": 50, "help": "fewest words of a repeat"},
    "weights": {
        "required": True,
        "type": json.loads,
        "help": 'weights by source, such as {"web": 1, "books": 3}',
    },
    "budget": {
        "type": float,
        "default": 1.0,
        "help": "words of the mix, as a multiple of the corpus's",
    },
    "max-copies": {"type": int, "default": 2},
    "tokenizer": {"required": True, "help": "JSON file of the tokenizer"},
    "end-id": {
        "required": True,
        "type": int,
        "help": "the id that closes every document",
    },
}


def exact_dedup(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one row per distinct text."""
    return drop_exact_duplicates(documents)


def near_dedup(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove near-duplicates with MinHash, keeping one row per cluster."""
    return minhash.drop_near_duplicates(
        documents, minhash.MinHash(percent=args.percent)
    )


def cut_passages(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID."""
    return remove_repeated_passages(documents, args.window)


def group_fingerprints(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cluster documents with similar body text using SpotSigs, ignoring surrounding boilerplate."""
    spot_sigs = spot_signatures.SpotSigs(
        spot_signatures.find_most_frequent_words(documents)
    )
    return spot_signatures.group_by_fingerprint(documents, spot_sigs, args.percent)


def redact(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII and secrets with their entity type."""
    labelled_df = (
        documents.sparkSession.read.parquet(args.spans)
        if args.spans
        else starter_labels(documents)
    )
    return documents.withColumn(
        "text", personal_data.redact_pii(personal_data.train_tagger(labelled_df))
    )


def filter_quality(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a quality classifier and keep documents that resemble the positive examples (label 1)."""
    model = quality.train_quality_model(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    return quality.drop_low_quality(documents, model)


def score_language(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's bits-per-byte score under a model trained on the whole corpus."""
    scored_df = context_mixing.train_context_mixing_model(documents).with_code_length(
        documents, "bits_per_byte"
    )
    return scored_df.withColumn(
        "bits_per_byte", scored_df["bits_per_byte"]["bits_per_byte"]
    )


def mix(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return mixing.SourceMix(
        documents, mixing.named_weights(args.weights), args.budget, args.max_copies
    ).rows()


def encode(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode texts as token IDs with a word-level BPE tokenizer."""
    return word_bpe.encode_texts(documents, args.tokenizer)


def write_shards(documents: DataFrame, args: argparse.Namespace) -> None:
    """Encode texts with a byte-level BPE tokenizer and write the token IDs as binary shards."""
    write_token_files(documents, args.out, args.tokenizer, args.end_id)


# Maps each job to the options it accepts in addition to --documents and --out.
JOBS: dict[
    Callable[[DataFrame, argparse.Namespace], DataFrame | None], Sequence[str]
] = {
    exact_dedup: (),
    near_dedup: ("percent",),
    cut_passages: ("window",),
    group_fingerprints: ("percent",),
    redact: ("spans",),
    filter_quality: ("labels",),
    score_language: (),
    mix: ("weights", "budget", "max-copies"),
    encode: ("tokenizer",),
    write_shards: ("tokenizer", "end-id"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fleetloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for option in ("documents", "out", *options):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = configure_arrow_batches(
        SparkSession.getActiveSession()
        or build_session(f"fleetloom {args.job.__name__}")
    )
    with scratch_scope():
        result_df = args.job(spark.read.parquet(args.documents), args)
        if result_df is not None:
            result_df.write.parquet(args.out)


if __name__ == "__main__":
    main()
