"""BPE tokenization via a word lookup table: split texts, encode each distinct word once and join the IDs back.

Common words use a broadcast join, so hot keys are never shuffled. Each text is stored as compact word
indices until it is joined with its rare words, which go through a shuffle join with their positions. Both
broadcast joins (common words to IDs, IDs to tokens) run on Arrow lists to avoid one Spark row per token.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_bytes,
    offsets_to_row_ids,
)
from fleetloom.llm.corpus import materialize_to_scratch, text_variant
from fleetloom.llm.texts import BLOCK_BYTES, block_ranges, iter_text_blocks
from fleetloom.llm.tokenizer import load_tokenizer, encode_text
from fleetloom.llm.vocabulary import (
    is_frequent_key,
    build_key_index,
    compute_partial_counts,
    find_key_positions,
    sum_counts,
)
from fleetloom.operators.keyed import groups_larger_than, lookup_join

_KEY_COLUMNS = ["doc_id", "variant"]
_KEY_SCHEMA = "doc_id long, variant long"
_WORDS_PER_CALL = 200
# Common words are indexed from 1; 0 marks a rare word. Indices are uint16; this sentinel marks one stored separately.
_LARGE_INDEX_THRESHOLD = 0xFFFF
# A single-token word that rarely occurs in text. Delimits words when several are encoded in one call.
_SEPARATOR = "\x07"


def _load_word_tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = load_tokenizer(tokenizer_file)
    text_ids, *word_ids = (
        encode_text(tokenizer, text) for text in (" of\n the ", "of", "the")
    )
    if tokenizer.decoder or text_ids != word_ids[0] + word_ids[1]:
        raise ValueError(
            "a tokenizer that drops white space and has no decoder of its own is needed"
        )
    return tokenizer


def _encode_word_chunk(tokenizer: Tokenizer, words: list[str]) -> pa.BinaryArray:
    separator_ids = encode_text(tokenizer, _SEPARATOR)
    token_ids = np.array(
        encode_text(tokenizer, f" {_SEPARATOR} ".join([*words, ""])), "<u4"
    )
    word_ends = (
        np.flatnonzero(token_ids == separator_ids[0]) if len(separator_ids) == 1 else []
    )
    if len(word_ends) != len(words):
        return pa.array(
            [np.array(encode_text(tokenizer, word), "<u4").tobytes() for word in words]
        )
    return to_binary_array(
        np.delete(token_ids, word_ends),
        np.append(0, word_ends - np.arange(len(word_ends))),
    )


def _encode_words(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].to_pylist()
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        yield batch.append_column(
            "id_bytes",
            pa.concat_arrays(
                [_encode_word_chunk(tokenizer.value, chunk) for chunk in chunks]
            ),
        )


def build_word_table(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Build a lookup table of each distinct `word` with its `count` and encoded `id_bytes`."""
    counts_df = sum_counts(
        compute_partial_counts(
            documents_df, lambda texts: texts.words().strings(), "string"
        )
    ).toDF("word", "count")
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        _load_word_tokenizer(tokenizer_file)
    )
    encode_partition = partial(_encode_words, tokenizer=tokenizer_broadcast)
    return materialize_to_scratch(
        counts_df.mapInArrow(
            encode_partition, "word string, count long, id_bytes binary"
        )
    )


def _extract_rare_words(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_blocks(batches):
        words = texts.words()
        row_ids, keys = offsets_to_row_ids(words.bounds), batch.select(_KEY_COLUMNS)
        # Deduplicate by key within the block; one row's lookups cover all of its duplicates.
        keep_mask = np.zeros(len(batch), bool)
        keep_mask[
            list(
                {
                    tuple(key.values()): row_id
                    for row_id, key in enumerate(keys.to_pylist())
                }.values()
            )
        ] = True
        rare_indices = np.flatnonzero(
            (find_key_positions(words, common.value["words"]) < 0) & keep_mask[row_ids]
        )
        rare_batch = keys.take(row_ids[rare_indices]).append_column(
            "position",
            pa.array(rare_indices - words.bounds[row_ids[rare_indices]], pa.int32()),
        )
        yield rare_batch.append_column("word", words.strings(rare_indices))


def _index_words(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_blocks(batches):
        words = texts.words()
        word_indices = find_key_positions(words, common.value["words"]) + 1
        is_large = word_indices >= _LARGE_INDEX_THRESHOLD
        index_bytes = to_binary_array(
            np.minimum(word_indices, _LARGE_INDEX_THRESHOLD).astype(np.uint16),
            words.bounds,
        )
        large_index_bytes = to_binary_array(
            word_indices[is_large], lengths_to_offsets(is_large)[words.bounds]
        )
        yield batch.select(_KEY_COLUMNS).append_column(
            "numbers", index_bytes
        ).append_column("large_numbers", large_index_bytes)


def _assemble_token_ids(
    index_bytes: pa.Array,
    large_index_bytes: pa.Array,
    rare_ids: pa.ListArray,
    common_ids: pa.Array,
) -> pa.Array:
    word_indices, offsets = from_bytes(index_bytes, np.uint16)
    positions = word_indices.astype(np.int32) - 1
    id_lookup = pa.concat_arrays([common_ids, rare_ids.flatten()])
    positions[word_indices == _LARGE_INDEX_THRESHOLD] = (
        from_bytes(large_index_bytes, np.int32)[0] - 1
    )
    positions[positions < 0] = np.arange(len(common_ids), len(id_lookup))
    return pc.binary_join(to_list_array(id_lookup.take(positions), offsets), b"")


def encode_texts(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row's text, returning its `doc_id` and token IDs as `id_bytes` (little-endian uint32).

    The IDs match tokenizing the full text directly, without added special tokens, truncation or padding.
    Null, empty or blank texts produce no tokens. Every input row yields an output row, including duplicate
    rows and null or duplicate doc_ids. Other columns are ignored.
    """
    words_df = build_word_table(documents_df, tokenizer_file)
    is_common = is_frequent_key(words_df, "word")
    common_table = (
        words_df.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    words, id_bytes = (
        common_table[name].combine_chunks() for name in ("word", "id_bytes")
    )
    common_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        {"words": build_key_index(words), "id_bytes": id_bytes}
    )

    # The join key is shuffled twice with every rare word, so only include the text hash if doc_id isn't unique.
    has_unique_ids = groups_larger_than(
        documents_df.select("doc_id"), ["doc_id"], 1
    ).isEmpty()
    texts_df = documents_df.select(
        "doc_id",
        (F.expr("0L") if has_unique_ids else text_variant()).alias("variant"),
        "text",
    )
    rare_words_df = texts_df.mapInArrow(
        partial(_extract_rare_words, common=common_broadcast),
        f"{_KEY_SCHEMA}, position int, word string",
    )
    matched_df = lookup_join(
        rare_words_df, words_df.filter(~is_common), ["word"], "inner"
    ).select(*_KEY_COLUMNS, "position", "id_bytes")
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "id_bytes")))[
        "id_bytes"
    ]
    rare_ids_df = materialize_to_scratch(
        matched_df.repartition(*_KEY_COLUMNS)
        .distinct()
        .groupBy(*_KEY_COLUMNS)
        .agg(ordered_ids.alias("rare_ids"))
    )

    indexed_schema = f"{_KEY_SCHEMA}, numbers binary, large_numbers binary"
    indexed_df = texts_df.mapInArrow(
        partial(_index_words, common=common_broadcast), indexed_schema
    )
    assemble_udf = F.arrow_udf(
        lambda *columns: _assemble_token_ids(
            *columns, common_broadcast.value["id_bytes"]
        ),
        "binary",
    )
    joined_df = lookup_join(indexed_df, rare_ids_df.hint("merge"), _KEY_COLUMNS)
    return joined_df.select(
        "doc_id", assemble_udf("numbers", "large_numbers", "rare_ids").alias("id_bytes")
    )


def decode_token_ids(id_bytes: Column | str, tokenizer_file: str) -> Column:
    """Decode a column of token IDs to space-separated tokens, matching the tokenizer's own output.

    Special tokens are kept and unknown IDs are skipped. Null decodes to an empty string.
    """
    tokenizer = _load_word_tokenizer(tokenizer_file)
    vocabulary = pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 2)),
        pa.string(),
    )

    def decode(column: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for block in block_ranges(
            pc.binary_length(column).fill_null(0).to_numpy(), BLOCK_BYTES
        ):
            token_ids, offsets = from_bytes(column.slice(*block), "<u4")
            tokens = vocabulary.take(np.minimum(token_ids, len(vocabulary) - 1))
            if tokens.null_count:
                tokens, offsets = (
                    tokens.drop_null(),
                    lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
                )
            texts.append(pc.binary_join(to_list_array(tokens, offsets), " "))
        return pa.concat_arrays(texts)

    return F.arrow_udf(decode, "string")(id_bytes)
