"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator
from functools import partial

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit, pickle_module_by_value
from fleetloom.storage.scratch import materialize

pickle_module_by_value(__name__)

EDGES_PER_CHUNK = Limit("spark.fleetloom.chunkLinks", 1_000_000)

_ENDPOINT_COLUMNS = ("source", "target")


def _find_chunk_representatives(
    batches: list[pyarrow.RecordBatch],
) -> pyarrow.RecordBatch:
    """Use union-find to map each node to the lowest-hash node in its component within this chunk."""
    edges = pyarrow.Table.from_batches(batches)
    endpoints = (
        pyarrow.chunked_array(edges["source"].chunks + edges["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    hashes = numpy.empty(len(nodes), numpy.int64)
    hashes[node_indices] = numpy.concatenate(
        [edges["source_hash"].to_numpy(), edges["target_hash"].to_numpy()]
    )
    hash_order = numpy.argsort(hashes)
    rank = numpy.argsort(hash_order)
    left, right = numpy.split(rank[node_indices], 2)
    parent = numpy.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        numpy.minimum.at(parent, numpy.maximum(*roots), numpy.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    representatives = hash_order[parent[rank]]
    return pyarrow.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(representatives),
            "leader_hash": hashes[representatives],
        }
    )


def _iter_chunk_representatives(
    batches: Iterator[pyarrow.RecordBatch], chunk_links: int
) -> Iterator[pyarrow.RecordBatch]:
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), chunk_links):
            buffer.append(batch.slice(offset, chunk_links))
            if sum(map(len, buffer)) >= chunk_links:
                yield _find_chunk_representatives(buffer)
                buffer = []
    if buffer:
        yield _find_chunk_representatives(buffer)


def _find_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its lowest-hash representative (`leader`) across all edge chunks."""
    chunk_size = EDGES_PER_CHUNK.of(edges_df.sparkSession)
    node_type = edges_df.schema["source"].dataType.simpleString()
    hashed_df = edges_df.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        }
    )
    candidates_df = hashed_df.mapInArrow(
        partial(_iter_chunk_representatives, chunk_links=chunk_size),
        f"node {node_type}, leader {node_type}, leader_hash long",
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("leader", "leader_hash").alias("leader")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the `source`/`target` edges with its `component`, identified by a member node.

    Each iteration contracts nodes into their lowest-hash neighbour and relabels the remaining edges.
    This removes a roughly constant fraction of the nodes, so the iteration count is logarithmic in graph
    size, regardless of diameter. Tasks also contract the components within each edge chunk, so the loop
    ends once the remaining edges fit in one chunk. A high-degree node's edges may span many chunks.
    """
    remaining_df = materialize(edges_df.select(*_ENDPOINT_COLUMNS))
    mapping_dfs: list[DataFrame] = []
    while True:
        num_chunks = math.ceil(
            remaining_df.count() / EDGES_PER_CHUNK.of(edges_df.sparkSession)
        )
        mapping_df = materialize(
            _find_representatives(
                remaining_df.coalesce(max(num_chunks, 1)), seed=len(mapping_dfs)
            )
        )
        mapping_dfs.append(mapping_df)
        if num_chunks <= 1:
            break
        for endpoint in _ENDPOINT_COLUMNS:
            endpoint_mapping_df = mapping_df.withColumnRenamed("node", endpoint)
            remaining_df = (
                remaining_df.join(endpoint_mapping_df, endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        canonical_edges_df = remaining_df.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        remaining_df = materialize(
            canonical_edges_df.filter("source != target").distinct()
        )

    components_df = mapping_dfs.pop().withColumnRenamed("leader", "component")
    for mapping_df in reversed(mapping_dfs):
        component_lookup_df = components_df.withColumnRenamed("node", "leader")
        components_df = lookup_join(
            mapping_df, component_lookup_df, ["leader"]
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components_df
