"""Algorithms on undirected graphs represented as distinct ``(src, dst)`` edges.

All of them use label propagation: in each hop, vertices whose label just changed send it to their neighbours, and each
vertex aggregates its messages. Vertices are first assigned numeric IDs, so a hop is a join and a hash aggregate on
integers. Messages are partially aggregated before the shuffle, and the edges of high-degree vertices are salted across
many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.sizing import (
    fits_broadcast,
    is_broadcast_enabled,
    get_shuffle_partitions,
    materialize_for_broadcast,
)
from txnrisk.operators.skew import Salting, lookup
from txnrisk.sources.scratch import materialize

HOPS_PER_CHECKPOINT = 6
HOPS_PER_CONTRACTION = 4
WITNESSES = 1000
# Maximum edges per partition for which the vertices are guaranteed to fit in a task's hash table.
MAX_HASHED_EDGES = 1_000_000

# Maps a hop number to the SQL aggregates that compute a vertex's next state, including ``changed``, from its messages.
SelectExprBuilder = Callable[[int], list[str]]


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def relabel_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap both endpoints of materialized edges using ``(old, new)`` pairs. Drop edges with an unmapped endpoint."""
    src_mapped = lookup(
        edges.select("src", "dst"), id_mapping.toDF("src", "new_src"), ["src"], "inner"
    )
    both_mapped = lookup(
        src_mapped,
        id_mapping.toDF("dst", "new_dst"),
        ["dst"],
        "inner",
        skewed_like=edges,
    )
    return both_mapped.selectExpr("new_src AS src", "new_dst AS dst")


def _own(column: str) -> str:
    """Return a SQL aggregate that reads a vertex's previous ``column`` value from its self-loop message."""
    return f"max(if(src = dst, {column}, NULL))"


class _Edges:
    """Materialized bidirectional edges between numeric vertex IDs, with a self-loop on every vertex.

    The self-loop carries a vertex's state into the next hop. The state is therefore read only once per hop, so the
    query plan grows linearly when hops are chained.
    """

    def __init__(self, edges: DataFrame):
        # Spark infers this filter for all hops in a plan except the last, which would otherwise reshuffle the edges.
        self.rows = materialize(edges).filter("src IS NOT NULL AND dst IS NOT NULL")
        self._salting = (
            Salting(["src"])
            if fits_broadcast(self.rows)
            else Salting.measure(self.rows, ["src"])
        )

    def hop(self, state: DataFrame, aggregates: list[str]) -> DataFrame:
        messages = self._with_state(self.rows, state).filter("changed OR src = dst")
        return messages.groupBy(F.expr("dst AS src")).agg(*map(F.expr, aggregates))

    def _with_state(self, edges: DataFrame, state: DataFrame) -> DataFrame:
        """Join each edge to the state of its ``src``. A shuffle hash join avoids sorting all edges on every hop."""
        if 0 < self._salting.n_rows <= MAX_HASHED_EDGES * get_shuffle_partitions(edges):
            state = state.hint("shuffle_hash")
        return self._salting.join(edges, state, "inner")

    def spread(
        self, state: DataFrame, hops: range, build_aggregates: SelectExprBuilder
    ) -> DataFrame:
        for hop in hops:
            state = self.hop(state, build_aggregates(hop))
            if hop % HOPS_PER_CHECKPOINT == 0 and hop != hops[-1]:
                state = materialize(state)
                if state.filter("changed").isEmpty():
                    return state
        return materialize(state)

    def smallest_within(self, hops: int, keep_history: bool = False) -> DataFrame:
        def build_aggregates(hop: int) -> list[str]:
            aggregates = [
                "min(label) AS label",
                f"min(label) < {_own('label')} AS changed",
            ]
            if keep_history:
                aggregates += [
                    f"{_own(f'label_{prior_hop}')} AS label_{prior_hop}"
                    for prior_hop in range(hop - 1)
                ]
                aggregates.append(f"{_own('label')} AS label_{hop - 1}")
            return aggregates

        first_hop = self.rows.groupBy("src").agg(F.min("dst").alias("label"))
        state = first_hop.selectExpr("*", "label < src AS changed", "src AS label_0")
        if keep_history or fits_broadcast(self.rows):
            return self.spread(state, range(2, hops + 1), build_aggregates)
        state = self.spread(
            state, range(2, min(hops, HOPS_PER_CHECKPOINT) + 1), build_aggregates
        )
        for completed_hops in range(HOPS_PER_CHECKPOINT, hops, HOPS_PER_CHECKPOINT):
            (lowest,) = state.filter("changed").agg(F.min("label")).first()
            if lowest is None:
                break
            state = self._spread_changes(
                state, lowest, min(HOPS_PER_CHECKPOINT, hops - completed_hops)
            )
        return state

    def _spread_changes(self, state: DataFrame, lowest: int, hops: int) -> DataFrame:
        """Propagate materialized labels incrementally, tracking only changed vertices (few after the first hops).

        No label below ``lowest`` is still propagating, so edges into vertices that have converged on a label at or
        below it are pruned.
        """
        candidates = state.filter(
            F.col("changed") | (F.col("label") > lowest)
        ).selectExpr("src", "label AS stored_label")
        edges = self._with_state(self.rows, candidates).selectExpr(
            "dst AS src", "src AS dst", "stored_label"
        )
        aggregates = [
            "min(label) AS label",
            f"coalesce(min(label) < {_own('label')}, true) AS changed",
        ]
        updates = state.filter("changed")
        for _ in range(hops):
            messages = self._with_state(edges, updates).filter(
                "src = dst OR changed AND label < stored_label"
            )
            updates = messages.groupBy(F.expr("dst AS src")).agg(
                *map(F.expr, aggregates)
            )
        updated_cols = [
            F.coalesce(f"new_{name}", name).alias(name) for name in ("label", "changed")
        ]
        merged = state.join(
            updates.toDF("src", "new_label", "new_changed"), "src", "left"
        )
        return materialize(merged.select("src", *updated_cols))


class Graph:
    """A graph materialized once for reuse across passes. Numeric IDs follow ``order``, or ``vertex_id`` by default."""

    def __init__(self, edges: DataFrame, order: Column | None = None):
        edges = materialize(edges)
        vertex_ids = edges.selectExpr(
            "explode(array(src, dst)) AS vertex_id"
        ).distinct()
        sorted_ids = (
            vertex_ids.orderBy("vertex_id")
            if order is None
            else vertex_ids.orderBy(order, "vertex_id")
        )
        self.vertices = materialize(
            sorted_ids.withColumn("src", F.monotonically_increasing_id())
        )
        self_loops = self.vertices.selectExpr("src", "src AS dst")
        self.edges = _Edges(
            add_reverse_edges(relabel_edges(edges, self.vertices)).unionByName(
                self_loops
            )
        )

    def smallest_within(self, hops: int, keep_history: bool = False) -> DataFrame:
        """Label each vertex with the minimum numeric ID within ``hops``, including its own, as input to ``components``.

        With ``keep_history``, the labels from earlier hops are kept as ``label_0``, ``label_1`` and so on.
        """
        if hops < 1:
            raise ValueError("Labels must spread for at least one hop.")
        return self.edges.smallest_within(hops, keep_history)

    def components(self, labels: DataFrame) -> DataFrame:
        """Return each ``vertex_id`` with its ``component_id`` (its label's original ID) and ``component_size``."""
        sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
        components = materialize_for_broadcast(
            sizes.join(self.vertices.toDF("component_id", "label"), "label")
        )
        members = lookup(labels, components, ["label"], "inner").join(
            self.vertices, "src"
        )
        return members.select("vertex_id", "component_id", "component_size")

    def is_settled(self, labels: DataFrame) -> bool:
        """Check whether the labels have converged, meaning another hop would not change them.

        Only a vertex that just changed can update another, and a single update disproves convergence. Large graphs
        therefore check a sample of changed vertices first, and shuffle all edges only if that is inconclusive.
        """
        if is_broadcast_enabled(labels) and not fits_broadcast(self.edges.rows):
            sample = materialize(
                labels.filter("changed").select("src", "label").limit(WITNESSES)
            )
            messages = self.edges.rows.join(F.broadcast(sample), "src").groupBy(
                F.expr("dst AS src")
            )
            min_labels = materialize(messages.agg(F.min("label").alias("offer")))
            if not labels.join(min_labels, "src").filter("offer < label").isEmpty():
                return False
            if sample.count() < WITNESSES:
                return True
        return (
            self.edges.hop(labels, [f"min(label) < {_own('label')} AS changed"])
            .filter("changed")
            .isEmpty()
        )

    def nearest_source(self, sources: DataFrame, hops: int) -> DataFrame:
        """Return the nearest ``source`` and its distance for each vertex within ``hops`` of a source.

        ``sources`` contains ``(vertex_id, source)`` rows. Ties are broken by the smallest source. A source is at
        distance 0 from itself even if it has no edges.
        """

        def build_aggregates(hop: int) -> list[str]:
            return [
                f"coalesce({_own('hops')}, {hop}) AS hops",
                f"coalesce({_own('source')}, min(source)) AS source",
                f"{_own('hops')} IS NULL AS changed",
            ]

        sources = materialize(sources.selectExpr("vertex_id", "0 AS hops", "source"))
        state = sources.join(self.vertices, "vertex_id").withColumn(
            "changed", F.lit(True)
        )
        reached = (
            self.edges.spread(state, range(1, hops + 1), build_aggregates)
            .filter("hops > 0")
            .join(self.vertices, "src")
        )
        return sources.unionByName(reached.select(sources.columns))


def convergence_trace(labels: DataFrame, hops: int) -> DataFrame:
    """Count distinct labels and changed vertices after each hop from 0 to ``hops``, given labels with history.

    A label exists from hop 0 until its last vertex is relabelled, so one aggregate per label gives all the counts.
    """
    history = [
        name if (name := f"label_{hop}") in labels.columns else "label"
        for hop in range(hops + 1)
    ]
    replaced = [
        f"if({history[hop]} != {history[hop + 1]}, {history[hop]}, NULL)"
        for hop in range(hops)
    ]
    assignments = labels.selectExpr(
        f"posexplode(array({', '.join(replaced)}, label)) AS (held_until, label)"
    ).dropna()
    lifetimes = assignments.groupBy("label").agg(
        F.max("held_until").alias("exists_until")
    )
    count_exprs = [
        f"struct({hop} AS round_no, count_if(exists_until >= {hop}) AS n_labels, "
        f"count_if(held_until = {hop - 1}) AS n_changed)"
        for hop in range(hops + 1)
    ]
    combined = lifetimes.unionByName(assignments, allowMissingColumns=True)
    return combined.agg(F.array(*map(F.expr, count_exprs)).alias("counts")).select(
        F.inline("counts")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``vertex_id`` with its ``component_id`` (the component's minimum vertex ID) and ``component_size``.

    Vertices are numbered in pseudo-random order and contracted into the smallest nearby vertex, repeating until no
    edges remain. Each pass shortens paths by a factor, so the number of passes is logarithmic in the path length
    (based on randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    graph = Graph(input_edges, order=F.xxhash64("vertex_id"))
    edges, mappings = graph.edges, []
    while not mappings or not edges.rows.isEmpty():
        mappings.append(
            edges.smallest_within(HOPS_PER_CONTRACTION).select("src", "label")
        )
        contracted = add_reverse_edges(
            relabel_edges(edges.rows.filter("src < dst"), mappings[-1]).filter(
                "src != dst"
            )
        )
        edges = _Edges(
            contracted.selectExpr("src", "explode(array(src, dst)) AS dst").distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, labels.toDF("label", "merged_into"), ["label"])
        labels = materialize(
            resolved.selectExpr("src", "coalesce(merged_into, label) AS label")
        )
    members = materialize(labels.join(graph.vertices, "src").drop("src"))
    components = members.groupBy("label").agg(
        F.min("vertex_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["label"], "inner").drop("label")


def get_changed_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the ``connected_components`` rows inserted or updated by ``new_edges``, without reading earlier edges.

    Each existing component is contracted to a single vertex, so the graph to process is no larger than ``new_edges``.
    """
    existing = components.selectExpr(
        "vertex_id", "component_id AS part", "component_size AS size"
    )
    contracted_edges = materialize(new_edges)
    for endpoint in ("src", "dst"):
        joined = lookup(
            contracted_edges,
            existing.selectExpr(f"vertex_id AS {endpoint}", "part"),
            [endpoint],
        )
        contracted_edges = joined.withColumn(
            endpoint, F.coalesce("part", endpoint)
        ).drop("part")

    merged = connected_components(contracted_edges.filter("src != dst").distinct())
    merged = merged.selectExpr("vertex_id AS part", "component_id")
    mapping = materialize(
        merged.join(
            existing.filter("vertex_id = part").drop("vertex_id"), "part", "left"
        )
    )
    sizes = mapping.groupBy("component_id").agg(
        F.sum(F.coalesce("size", F.lit(1))).alias("component_size")
    )
    mapping = materialize(lookup(mapping, sizes, ["component_id"], "inner"))

    updated = lookup(existing.drop("size"), mapping, ["part"], "inner")
    inserted = mapping.filter("size IS NULL").withColumn("vertex_id", F.col("part"))
    return updated.unionByName(inserted).select(components.columns)
