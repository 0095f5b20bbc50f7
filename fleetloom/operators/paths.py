"""Shortest paths between many node pairs, computed per area, or with iterative joins when an area is too large."""

from collections.abc import Callable, Mapping, Sequence

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetloom.operators.components import connected_components
from fleetloom.operators.keyed import lookup_join
from fleetloom.session import Limit, pickle_module_by_value
from fleetloom.storage.scratch import materialize

pickle_module_by_value(__name__)

AREA_LINKS = Limit("spark.fleetloom.maxAreaLinks", 500_000)

# Each task batches its origins so that the origin-by-node cost matrix fits in the CPU cache.
_MAX_TABLE_CELLS = 250_000

_MIN_ORIGINS_PER_SPLIT = 32
_SPLITS_PER_CORE = 8

_ENDPOINT_COLUMNS = ("source", "target")
_PATH_SCHEMA = "source long, target long, cost double, length double, path array<long>"


class _AreaGraph:
    """An area's graph in CSR layout: nodes are indexed from 0 and each node's outgoing links are contiguous."""

    def __init__(self, nodes: numpy.ndarray, links: pyarrow.Table):
        links = links.sort_by([("source", "ascending"), ("target", "ascending")])
        self.nodes = nodes
        self.tail, self.head = (
            nodes.searchsorted(links[column].to_numpy())
            for column in ("source", "target")
        )
        self.cost = links["cost"].to_numpy()
        self.length = links["length"].to_numpy()
        self.first_exit = self.tail.searchsorted(numpy.arange(len(nodes) + 1))
        self.outside = numpy.unique(self.head[links["leaves"].to_numpy()])

    def search(
        self,
        min_costs: numpy.ndarray,
        frontier: numpy.ndarray,
        goal_slots: numpy.ndarray,
    ) -> numpy.ndarray:
        """Relax links, updating `min_costs` in place, and return the predecessor link of each slot.

        A slot is a flat index into the cost matrix: origin index * node count + node index. A slot is
        expanded only if its cost just improved and is below the highest goal cost of its origin.
        """
        num_nodes = len(self.nodes)
        predecessors = numpy.full(len(min_costs), -1)
        while len(frontier):
            upper_bounds = numpy.zeros(len(min_costs) // num_nodes)
            numpy.maximum.at(
                upper_bounds, goal_slots // num_nodes, min_costs[goal_slots]
            )
            frontier = frontier[
                min_costs[frontier] < upper_bounds[frontier // num_nodes]
            ]
            node_idx = frontier % num_nodes
            end_offsets = self.first_exit[node_idx + 1]
            out_degrees = end_offsets - self.first_exit[node_idx]
            link_idx = (end_offsets - out_degrees.cumsum()).repeat(
                out_degrees
            ) + numpy.arange(out_degrees.sum())
            slots = (frontier - node_idx).repeat(out_degrees) + self.head[link_idx]
            costs = min_costs[frontier].repeat(out_degrees) + self.cost[link_idx]
            improved = numpy.flatnonzero(costs < min_costs[slots])
            slots = slots[improved]
            costs = costs[improved]
            link_idx = link_idx[improved]
            numpy.minimum.at(min_costs, slots, costs)
            cheapest = numpy.flatnonzero(costs == min_costs[slots])
            slots = slots[cheapest]
            link_idx = link_idx[cheapest]
            predecessors[slots] = link_idx
            frontier = slots[predecessors[slots] == link_idx]
        return predecessors

    def walk_back(self, predecessors: numpy.ndarray, end_slots: numpy.ndarray) -> dict:
        """Reconstruct the `length` and `path` to each end slot from the predecessor links."""
        num_nodes = len(self.nodes)
        # Backtrack all paths at once, padding those that have reached their start with -1.
        slots = end_slots.copy()
        lengths = numpy.zeros(len(end_slots))
        steps = [end_slots % num_nodes]
        while (is_active := predecessors[slots] >= 0).any():
            link_idx = predecessors[slots[is_active]]
            lengths[is_active] += self.length[link_idx]
            slots[is_active] += self.tail[link_idx] - self.head[link_idx]
            steps.append(numpy.where(is_active, slots % num_nodes, -1))
        padded = numpy.column_stack(steps[::-1])
        offsets = numpy.concatenate([[0], (padded >= 0).sum(axis=1).cumsum()]).astype(
            numpy.int32
        )
        return {
            "length": lengths,
            "path": pyarrow.ListArray.from_arrays(
                offsets, self.nodes[padded[padded >= 0]]
            ),
        }

    def slots(self, pairs: pyarrow.Table) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Return the distinct sources and the cost matrix slot of each row's target."""
        origins, origin_idx = numpy.unique(
            pairs["source"].to_numpy(), return_inverse=True
        )
        return origins, origin_idx * len(self.nodes) + self.nodes.searchsorted(
            pairs["target"].to_numpy()
        )

    def paths(self, pairs: pyarrow.Table) -> pyarrow.Table:
        num_nodes = len(self.nodes)
        origins, goal_slots = self.slots(pairs)
        start_slots = numpy.arange(len(origins)) * num_nodes + self.nodes.searchsorted(
            origins
        )
        min_costs = numpy.full(len(origins) * num_nodes, numpy.inf)
        min_costs[start_slots] = 0
        predecessors = self.search(min_costs, start_slots, goal_slots)
        min_exit_costs = min_costs.reshape(len(origins), num_nodes)[
            :, self.outside
        ].min(axis=1, initial=numpy.inf)
        return pyarrow.table(
            {
                "source": origins[goal_slots // num_nodes],
                "target": self.nodes[goal_slots % num_nodes],
                "cost": pyarrow.array(
                    min_costs[goal_slots], mask=numpy.isinf(min_costs[goal_slots])
                ),
                **self.walk_back(predecessors, goal_slots),
                "is_final": min_costs[goal_slots]
                <= min_exit_costs[goal_slots // num_nodes],
            }
        )

    def crossings(self, partial_paths: pyarrow.Table) -> pyarrow.Table:
        """Extend partial paths and return the segments that lower a goal's cost or leave the area."""
        num_nodes = len(self.nodes)
        is_goal = partial_paths["is_goal"].to_numpy()
        origins, slots = self.slots(partial_paths)
        min_costs = numpy.full(len(origins) * num_nodes, numpy.inf)
        min_costs[slots] = partial_paths["cost"].to_numpy()
        predecessors = self.search(min_costs, slots[~is_goal], slots[is_goal])
        end_slots = numpy.union1d(
            slots[is_goal],
            numpy.arange(len(origins))[:, None] * num_nodes + self.outside,
        )
        end_slots = end_slots[predecessors[end_slots] >= 0]
        return pyarrow.table(
            {
                "source": origins[end_slots // num_nodes],
                "target": self.nodes[end_slots % num_nodes],
                "cost": min_costs[end_slots],
                **self.walk_back(predecessors, end_slots),
                "leaves": numpy.isin(end_slots % num_nodes, self.outside),
            }
        )


def _search_areas(
    df: DataFrame,
    links: DataFrame,
    area: Sequence[str],
    search_fn: Callable[..., pyarrow.Table],
    schema: str,
) -> DataFrame:
    """Apply an `_AreaGraph` method to each area's rows, keeping rows with the same `source` together.

    An area with many origins is split across tasks, with its links replicated to each split. The split size
    grows with the number of origins, which limits the extra replicas across all areas to a few per core.
    """
    spark = df.sparkSession
    # The search is far more expensive than its input size suggests, so Spark must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    origin_counts = materialize(
        df.groupBy(*area).agg(F.count_distinct("source").alias("_origins"))
    )
    num_origins = origin_counts.agg(F.sum("_origins")).first()[0] or 0
    split_size = max(
        _MIN_ORIGINS_PER_SPLIT,
        num_origins / (_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    split_counts = origin_counts.select(
        *area, F.ceil(F.col("_origins") / split_size).alias("_n")
    )

    def group_by_split(input_df: DataFrame, split_expr: str) -> GroupedData:
        with_split = lookup_join(input_df, split_counts, area, "inner").withColumn(
            "_share", F.expr(split_expr)
        )
        by_task = with_split.select(
            F.struct(*area, "_share").alias("_task"), *input_df.drop(*area).columns
        )
        return by_task.repartition(num_partitions, "_task").groupBy("_task")

    def search_in_batches(
        queries: pyarrow.Table, area_links: pyarrow.Table
    ) -> pyarrow.Table:
        endpoints = [
            table[column].to_numpy()
            for table in (queries, area_links)
            for column in _ENDPOINT_COLUMNS
        ]
        graph = _AreaGraph(numpy.unique(numpy.concatenate(endpoints)), area_links)
        batch_ids = (
            numpy.unique(endpoints[0], return_inverse=True)[1]
            * len(graph.nodes)
            // _MAX_TABLE_CELLS
        )
        batches = (
            queries.filter(batch_ids == batch_id)
            for batch_id in range(batch_ids.max(initial=0) + 1)
        )
        return pyarrow.concat_tables(search_fn(graph, batch) for batch in batches)

    query_groups = group_by_split(df, "coalesce(pmod(xxhash64(source), _n), 0)")
    link_groups = group_by_split(
        links.select(*area, *_ENDPOINT_COLUMNS, "cost", "length", "leaves"),
        "explode(sequence(0, _n - 1))",
    )
    return query_groups.cogroup(link_groups).applyInArrow(search_in_batches, schema)


def filter_connected_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Keep pairs whose `source` and `target` are in the same connected component. Other pairs have no path."""
    components = materialize(connected_components(links))
    with_component = lookup_join(
        pairs, components.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    target_components = components.withColumnRenamed("node", "target")
    return lookup_join(
        with_component, target_components, ["target", "component"], "left_semi"
    ).drop("component")


def cheapest_paths(
    pairs: DataFrame, links: DataFrame, area: Sequence[str]
) -> DataFrame:
    """Return the cheapest path's `cost`, `length` and nodes (`path`) for each `source`/`target` pair within its area.

    Node IDs are integers. Links are directed edges from `source` to `target` with a positive `cost`, a `length`,
    and a `leaves` flag that is true if the target is outside the area. The cost is null if no path exists.
    `is_final` is true if leaving the area costs at least as much, so a wider search cannot change the result.
    An area's links must fit in one task. Areas with many origins are split across multiple tasks.
    """
    queries = pairs.select(
        *area, *(F.col(column).cast("long") for column in _ENDPOINT_COLUMNS)
    )
    return _search_areas(
        queries, links, area, _AreaGraph.paths, f"{_PATH_SCHEMA}, is_final boolean"
    )


def cheapest_paths_by_joins(
    pairs: DataFrame, links: DataFrame, area_of_target: Mapping[str, Column]
) -> DataFrame:
    """Compute final `cheapest_paths` results for distinct pairs on a graph that need not fit in one task.

    Links are keyed by area, as in `cheapest_paths`. `area_of_target` must identify an area containing all
    outgoing links of the `target` node. Each iteration joins newly improved paths to the area of their last node
    and extends them across it, provided they cost less than the highest goal cost of their origin. The cheapest
    path is kept per origin and goal or boundary node, until the frontier is empty.
    """
    goals = pairs.selectExpr(
        *_ENDPOINT_COLUMNS,
        "double('inf') AS cost",
        "false AS is_new",
        "true AS is_goal",
    )
    starts = pairs.selectExpr(
        "source", "source AS target", "0D AS cost", "true AS is_new", "false AS is_goal"
    )
    candidates = goals.union(starts).selectExpr(
        "*", "0D AS length", "array(bigint(target)) AS path"
    )
    area = list(area_of_target)
    while True:
        # Break cost ties in favour of the existing path so that it is not extended again.
        cheapest = F.min(F.struct("cost", "is_new", "length", "path")).alias("way")
        grouped = candidates.groupBy(*_ENDPOINT_COLUMNS).agg(
            cheapest, F.max("is_goal").alias("is_goal")
        )
        best_paths = materialize(grouped.select(*_ENDPOINT_COLUMNS, "is_goal", "way.*"))
        goals = best_paths.filter("is_goal")
        bounds = goals.groupBy("source").agg(F.max("cost").alias("bound"))
        frontier = lookup_join(
            best_paths.filter("is_new"),
            bounds,
            ["source"],
            "left_semi",
            F.expr("cost < bound"),
        )
        if frontier.isEmpty():
            return goals.selectExpr(
                *_ENDPOINT_COLUMNS,
                "nullif(cost, double('inf')) AS cost",
                "length",
                "path",
                "true AS is_final",
            )
        area_entries = frontier.withColumns({**area_of_target, "is_goal": F.lit(False)})
        area_goals = lookup_join(
            goals, area_entries.select("source", *area).distinct(), ["source"], "inner"
        )
        queries = materialize(
            area_entries.unionByName(area_goals).select(
                *area, *_ENDPOINT_COLUMNS, "cost", "is_goal"
            )
        )
        segments = _search_areas(
            queries,
            links,
            area,
            _AreaGraph.crossings,
            f"{_PATH_SCHEMA}, leaves boolean",
        )
        prefixes = frontier.selectExpr(
            "source",
            "target AS entry",
            "length AS length_before",
            "path AS path_before",
        )
        joined = lookup_join(
            segments.withColumn("entry", F.col("path")[0]),
            prefixes,
            ["source", "entry"],
            "inner",
        )
        extended_paths = joined.selectExpr(
            *_ENDPOINT_COLUMNS,
            "false AS is_goal",
            "cost",
            "leaves AS is_new",
            "length_before + length AS length",
            "concat(path_before, slice(path, 2, size(path))) AS path",
        )
        existing_paths = best_paths.withColumns(
            {"is_new": F.lit(False), "path": F.expr("if(is_goal, path, NULL)")}
        )
        candidates = existing_paths.unionByName(extended_paths)
