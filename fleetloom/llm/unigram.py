"""Baseline unigram language model with additive smoothing, trained on exact corpus word counts."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.arrays import to_list_array, lengths_to_offsets, row_sums
from fleetloom.llm.corpus import named, materialize_to_scratch
from fleetloom.llm.texts import Texts, apply_text_kernel, make_struct_array
from fleetloom.llm.vocabulary import (
    is_frequent_key,
    build_key_index,
    compute_partial_counts,
    find_key_positions,
    sum_counts,
)
from fleetloom.operators.keyed import lookup_join

_SMOOTHING = 0.5
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def _look_up_common_words(texts: Texts, common: Broadcast) -> pa.StructArray:
    index, log_counts = common.value
    words = texts.lowered().words()
    positions = find_key_positions(words, index)
    is_rare = positions < 0
    rare_offsets = lengths_to_offsets(is_rare)[words.bounds]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        common_logs=row_sums(
            log_counts[positions[~is_rare]], words.bounds - rare_offsets
        ),
        rare_words=to_list_array(words.strings(is_rare), rare_offsets),
    )


def with_unigram_scores(documents_df: DataFrame, training: DataFrame) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score`, preserving other columns.

    Tokens are the ASCII-lowercased words plus one end-of-text token; a null text has only the end token.
    With N training tokens, V of them distinct, a token seen c times adds log10((c + 0.5) / (N + 0.5 * (V + 1))).
    Rows are not deduplicated. Common words use a broadcast lookup and rare words use a join, so the
    vocabulary size is unbounded and hot keys are never shuffled.
    """
    counts_df = materialize_to_scratch(
        sum_counts(
            compute_partial_counts(
                training, lambda texts: texts.lowered().words().strings(), "string"
            )
        )
    )
    n_end_tokens = training.count()
    n_words, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
    train_tokens = (n_words or 0) + n_end_tokens
    smoothed_total = train_tokens + _SMOOTHING * (n_distinct + (n_end_tokens > 0) + 1)
    log_counts_df = counts_df.withColumn("log", F.log10(F.col("count") + _SMOOTHING))
    is_common = is_frequent_key(counts_df)
    common_table = log_counts_df.filter(is_common).select("key", "log").toArrow()
    index = build_key_index(common_table["key"].combine_chunks())
    common_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (index, common_table["log"].to_numpy())
    )

    passthrough_struct = F.struct(
        F.lit(0),
        *(
            named(name)
            for name in documents_df.columns
            if name not in ("text", *_RESULT_COLUMNS)
        )
    )
    lookup_schema = "n_words long, common_logs double, rare_words array<string>"
    lookup_col = apply_text_kernel(
        partial(_look_up_common_words, common=common_broadcast), "text", lookup_schema
    )
    doc_words_df = documents_df.select(
        passthrough_struct.alias("others"), lookup_col.alias("words")
    )
    doc_words_df = materialize_to_scratch(
        doc_words_df.select(
            F.monotonically_increasing_id().alias("row"), "others", "words.*"
        )
    )
    rare_scores_df = (
        lookup_join(
            doc_words_df.select("row", F.explode("rare_words").alias("key")),
            log_counts_df.filter(~is_common),
            ["key"],
            "inner",
        )
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum("log").alias("rare_logs"))
    )
    n_tokens = F.col("n_words") + 1
    n_unknown = F.size("rare_words") - F.col("n_rare")
    n_known = F.col("n_words") - n_unknown + int(n_end_tokens > 0)
    log_count_sum = (
        F.col("common_logs") + F.col("rare_logs") + n_unknown * math.log10(_SMOOTHING)
    )
    score = (
        log_count_sum
        + math.log10(n_end_tokens + _SMOOTHING)
        - n_tokens * math.log10(smoothed_total)
    )
    result_cols = zip(
        (n_tokens, n_known, F.lit(train_tokens).cast("long"), score),
        _RESULT_COLUMNS,
        strict=True,
    )
    passthrough_cols = [
        F.col("others")[name].alias(name)
        for name in doc_words_df.schema["others"].dataType.names[1:]
    ]
    joined_df = doc_words_df.join(rare_scores_df, "row", "left").fillna(
        0, ["n_rare", "rare_logs"]
    )
    return joined_df.select(
        *passthrough_cols, *(column.alias(name) for column, name in result_cols)
    )
