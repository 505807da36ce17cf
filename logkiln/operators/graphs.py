"""Graph algorithms as iterative joins over an edge list with the columns ``src`` and ``dst``.

Each algorithm runs to convergence and checkpoints its state periodically, which truncates the
lineage and allows recovery from executor loss.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from logkiln.runtime import (
    checkpoint,
    session_settings,
    shuffle_partitions,
    written_out,
)

_STEPS_PER_CHECKPOINT = 6
_EDGES_PER_TASK = 50_000


class _Graph:
    """A weighted graph, partitioned for iterative message passing.

    Nodes get numeric ids, which are cheaper to shuffle than names. The outgoing edges of a hub are
    salted into ``parts`` of bounded size to avoid skew. Every node also has a self-loop with a null
    ``share``, which keeps it in the result of each step.
    """

    def __init__(self, edges: DataFrame, links_per_task: int) -> None:
        self._spark = edges.sparkSession
        edges = checkpoint(edges)
        self.nodes = checkpoint(
            edges.select(col("src").alias("name"), "weight")
            .union(edges.select("dst", lit(None)))
            .groupBy("name")
            .agg(F.sum("weight").alias("outflow"), F.count("weight").alias("degree"))
            .withColumn("parts", (col("degree") / links_per_task).cast("int") + 1)
            .withColumn("node", monotonically_increasing_id())
        )
        self.size, self.senders, num_edges, self._has_hubs = self.nodes.agg(
            F.count("*"),
            F.count("outflow"),
            F.sum(col("degree") + 1),
            F.max("parts") > 1,
        ).first()
        # Without hubs, a step's output is already partitioned by the next step's join key.
        self._keys = ["node", "part"] if self._has_hubs else ["node"]

        # Fix the partitioning here so that the checkpointed edges are never shuffled again.
        # Adaptive query execution would discard it and replan each short step.
        partitions = min(
            2 + (num_edges or 0) // links_per_task, shuffle_partitions(self._spark)
        )
        self._settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": partitions,
            # Lets all steps share one compiled class.
            "spark.sql.codegen.useIdInClassName": "false",
        }
        indexed_edges = checkpoint(self._numbered_links(edges))
        with session_settings(self._spark, self._settings):
            self._links = checkpoint(indexed_edges.repartition(partitions, *self._keys))

    def _numbered_links(self, edges: DataFrame) -> DataFrame:
        targets = self.nodes.select("name", "node", "parts").toDF(
            "dst", "target", "target_parts"
        )
        indexed_edges = (
            edges.join(self.nodes, col("src") == col("name"))
            .join(targets, "dst")
            .select(
                "node",
                pmod(F.hash("target"), "parts").alias("part"),
                "target",
                "target_parts",
                (col("weight") / col("outflow")).alias("share"),
            )
        )
        return indexed_edges.union(
            self.nodes.select("node", lit(0), "node", "parts", lit(None))
        )

    def propagate(
        self, state: DataFrame, num_steps: int, **updates: Column
    ) -> DataFrame:
        """Send each node's state along its edges and aggregate the messages, ``num_steps`` times.

        ``state`` needs the columns ``node`` and ``parts``, plus any referenced by ``updates``.
        """
        salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
        receiver = col("target").alias("node")
        updates = {"parts": F.max("target_parts"), **updates}
        aggregates = [update.alias(name) for name, update in updates.items()]
        for _ in range(num_steps):
            senders = state.select("*", salt) if self._has_hubs else state
            messages = self._links.join(senders.hint("shuffle_hash"), self._keys)
            state = messages.groupBy(receiver).agg(*aggregates)
        with session_settings(self._spark, self._settings):
            return checkpoint(state)


def _self_loop_value(column: str) -> Column:
    """Return a node's value from the previous step, received through its self-loop."""
    return F.max(when(col("share").isNull(), col(column)))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_task: int = _EDGES_PER_TASK,
) -> DataFrame:
    """Compute PageRank as ``(name, score)``, with a relative error of at most ``tolerance``.

    ``edges`` needs a ``weight`` column. Dangling nodes (no outgoing edges) distribute their score
    uniformly over all nodes. That only rescales the solution of ``x = 1 + damping * P x``, so this
    simpler system is solved and then normalised.
    """
    graph = _Graph(edges, links_per_task)
    score = col("score")
    state = graph.nodes.select(
        "node", "parts", lit(1.0).alias("score"), (col("degree") > 0).alias("sends")
    )

    # If a step changes no score by more than e * (1 + score / walk_bound), the relative error is at
    # most e. walk_bound is an upper bound on the mean length of the walks contributing to a score.
    walk_bound = math.log1p(graph.size / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    error_bound = F.max(F.abs(score - col("previous")) / (1 + score / walk_bound))

    total = graph.size
    outgoing_mass = graph.senders
    error = math.inf
    # Normalising can double the error.
    while graph.size and 2 * error > tolerance:
        # The outgoing mass determines the solution's total; rescaling to it speeds up convergence.
        rescaled = state.withColumn(
            "score", score * (graph.size / (total - damping * outgoing_mass))
        )
        state = graph.propagate(
            rescaled,
            _STEPS_PER_CHECKPOINT,
            score=1 + damping * zeroifnull(F.sum(col("share") * score)),
            previous=_self_loop_value("score"),
            sends=_self_loop_value("sends"),
        )
        total, outgoing_mass, error = state.agg(
            F.sum(score), F.sum(when(col("sends"), score)), error_bound
        ).first()
    return state.join(graph.nodes, "node").select(
        "name", try_divide(score, lit(total)).alias("score")
    )


def shortest_paths(
    edges: DataFrame, source: str, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Run a breadth-first search from ``source`` and return ``(name, depth, via)``.

    ``depth`` is the minimum hop count and ``via`` the smallest predecessor on a shortest path. Both
    are null for unreachable nodes. Each step expands only the frontier, so every edge is traversed
    once.
    """
    graph = _Graph(edges.withColumn("weight", lit(1)), links_per_task)
    name = col("name")
    via = lit(None).cast("string").alias("via")
    names = graph.nodes.select("node", name)
    source_node = graph.nodes.filter(name == source)
    frontier = visited = source_node.select(
        "node", "parts", lit(0).alias("depth"), via, name
    )
    for depth in count(1):
        neighbours = graph.propagate(frontier, 1, depth=lit(depth), via=F.min(name))
        frontier = written_out(
            neighbours.join(visited, "node", "left_anti").join(names, "node")
        )
        if frontier.isEmpty():
            return names.join(visited.drop("name"), "node", "left").select(
                name, "depth", "via"
            )
        visited = visited.unionByName(frontier)
        if depth % _STEPS_PER_CHECKPOINT == 0:
            visited = written_out(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(name, component)``, labelling each undirected component by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and even a long chain converges in few
    iterations. Both sides of each join are materialized first, so Spark can split the skewed
    partitions caused by hubs.
    """
    high = col("high")
    low = col("low")
    least = col("least")
    canonical_edges = written_out(
        edges.select(
            greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .filter(high != low)
        .distinct()
    )
    while True:
        neighbour_bounds = checkpoint(
            canonical_edges.select(high.alias("name"), low.alias("other"))
            .union(canonical_edges.select(low, low))
            .groupBy("name")
            .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
        )
        # Converged once every node has either a single, smaller neighbour or only larger ones.
        if neighbour_bounds.filter(least != col("greatest")).isEmpty():
            return neighbour_bounds.select("name", least.alias("component"))

        large_star = canonical_edges.join(neighbour_bounds, low == col("name")).select(
            high, least.alias("low")
        )
        large_star = checkpoint(large_star)
        min_neighbours = checkpoint(
            large_star.groupBy(high).agg(F.min(low).alias("least"))
        )
        canonical_edges = written_out(
            large_star.join(min_neighbours, "high")
            .select(
                when(low == least, high).otherwise(low).alias("high"),
                least.alias("low"),
            )
            .distinct()
        )
