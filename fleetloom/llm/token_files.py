"""Read and write token IDs as binary training shards, each a flat array with Elias-Fano document offsets.

Shard layout (little-endian):

    header       magic, bytes per ID, document count, token count, boundaries size in bytes, minimum doc_id
    ids          concatenated token IDs of all documents, each document terminated by `end_id`
    boundaries   document start offsets plus the final end offset, Elias-Fano encoded
    doc_ids      deltas from the header's minimum doc_id, Elias-Fano encoded

The `manifest` Parquet table next to the shards lists each shard with its global token offset. It is
written last and only references output of successful tasks, so readers never see files from failed tasks.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.arrays import to_binary_array, lengths_to_offsets
from fleetloom.llm.byte_bpe import ByteBpeEncoder, build_corpus_encoder
from fleetloom.llm.corpus import materialize_to_scratch, text_variant
from fleetloom.llm.elias_fano import EliasFano
from fleetloom.llm.texts import BLOCK_BYTES, block_ranges, iter_text_blocks
from fleetloom.operators.ordered import running_sum, scan
from fleetloom.storage.files import Folder

_MAGIC = b"FLTOKEN1"
_HEADER_FORMAT = "<8sIIQQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_DOCUMENTS_PER_SHARD = 1 << 17


class TokenShard:
    """Reader for a single shard. Keeps only the index in memory and reads token IDs on demand."""

    def __init__(self, file: pa.NativeFile):
        header = struct.unpack(_HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0))
        (
            magic,
            bytes_per_id,
            self.n_documents,
            n_tokens,
            boundary_bytes,
            self._least_id,
        ) = header
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        index_offset = _HEADER_BYTES + n_tokens * bytes_per_id
        index = file.read_at(file.size() - index_offset, index_offset)
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._distances = EliasFano.from_bytes(index[boundary_bytes:])

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._distances.select(0, self._distances.count).view(np.int64)
            + self._least_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(self.n_documents - len(non_null_ids), pa.int64()),
            ]
        )

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in [start, stop), followed by the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs of the documents in [start, stop)."""
        start_byte, end_byte = (
            self.offsets(start, stop)[[0, -1]] * self._id_type.itemsize
        )
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, _HEADER_BYTES + start_byte),
            self._id_type,
        )


def _write_shard(
    address: str, shard_index: int, blocks: list[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    doc_ids, token_ids, lengths = zip(*blocks, strict=True)
    non_null_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    min_doc_id = non_null_ids[0] if len(non_null_ids) else 0
    boundaries, deltas = (
        EliasFano.of(values.view(np.uint64)).to_bytes()
        for values in (offsets, non_null_ids - min_doc_id)
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        token_ids[0].itemsize,
        len(offsets) - 1,
        offsets[-1],
        len(boundaries),
        min_doc_id,
    )
    partition_id = TaskContext.get().partitionId()
    file_name = f"shard-{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.tokens"
    file_system, root = FileSystem.from_uri(address)
    file_system.create_dir(root)
    with file_system.open_output_stream(
        f"{root}/{file_name}", compression=None
    ) as file:
        for chunk in (header, *token_ids, boundaries, deltas):
            file.write(chunk)
    return pa.record_batch(
        {
            "name": [file_name],
            "n_documents": [len(offsets) - 1],
            "n_tokens": [int(offsets[-1])],
        }
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: ByteBpeEncoder,
    end_id: int,
    address: str,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    id_dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    buffer = []
    n_tokens = 0
    n_documents = 0
    shard_index = 0
    for batch, texts in iter_text_blocks(batches, min(2 * BLOCK_BYTES, shard_tokens)):
        token_ids, offsets = encoder.encode(texts)
        doc_ids = batch["doc_id"].drop_null().to_numpy().copy()
        buffer.append(
            (
                doc_ids,
                np.insert(token_ids, offsets[1:], end_id).astype(id_dtype),
                np.diff(offsets) + 1,
            )
        )
        n_tokens = n_tokens + len(token_ids) + len(batch)
        n_documents = n_documents + len(batch)
        if n_tokens >= shard_tokens or n_documents >= _MAX_DOCUMENTS_PER_SHARD:
            yield _write_shard(address, shard_index, buffer)
            buffer = []
            n_tokens = 0
            n_documents = 0
            shard_index = shard_index + 1
    if buffer:
        yield _write_shard(address, shard_index, buffer)


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize each text with byte-level BPE and write the token IDs to a new directory, sorted by doc_id.

    A null or empty text produces only `end_id`. Rows with duplicate doc_ids are all written, ordered by
    text hash, and null doc_ids sort last. Shards roll over at a document boundary shortly after reaching
    `shard_tokens`. Empty input produces an empty manifest. Other columns are ignored.
    """
    target = Folder(documents_df.sparkSession, output_dir)
    if target.has("manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    write_partition = partial(
        _write_shards,
        encoder=build_corpus_encoder(documents_df, tokenizer_file),
        end_id=end_id,
        address=target.arrow_address(),
        shard_tokens=shard_tokens,
    )
    sort_cols = F.asc_nulls_last("doc_id"), F.col("variant")
    texts_df = documents_df.select("doc_id", "text", text_variant().alias("variant"))
    sorted_df = texts_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    shards_df = materialize_to_scratch(
        sorted_df.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        )
    )
    offsets_df = scan(
        shards_df.withColumn("corpus", F.lit("")),
        ["corpus"],
        ["name"],
        {"end": running_sum("n_tokens")},
    )
    offsets_df.selectExpr(*shards_df.columns, "end - n_tokens AS start").write.parquet(
        f"{target.path}/manifest"
    )


def _read_shards(
    batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(address)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{manifest_entry['name']}") as file:
            shard = TokenShard(file)
            doc_ids, offsets = shard.doc_ids(), shard.offsets(0, shard.n_documents)
            for start, count in block_ranges(np.diff(offsets), BLOCK_BYTES):
                block_offsets = offsets[start : start + count + 1]
                id_bytes = to_binary_array(
                    shard.ids(start, start + count).astype("<u4"),
                    block_offsets - block_offsets[0],
                )
                columns = (
                    doc_ids.slice(start, count),
                    manifest_entry["start"] + block_offsets[:-1],
                    np.diff(block_offsets),
                    id_bytes,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "start", "n_tokens", "id_bytes"]
                )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `id_bytes` (little-endian uint32)."""
    source = Folder(spark, input_dir)
    manifest_df = spark.read.parquet(f"{source.path}/manifest")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_shards, address=source.arrow_address()),
        "doc_id long, start long, n_tokens long, id_bytes binary",
    )
