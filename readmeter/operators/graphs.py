"""Graph algorithms implemented as iterative joins and aggregations.

No step collects a node's neighbours into one row, so the cost of a hub is proportional to its edge count. Lineage is
truncated by writing to shared storage, and convergence checks collect only small aggregates to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from readmeter.operators.numbering import Numbering
from readmeter.operators.skew import (
    MAX_BROADCAST_ROWS,
    join_skew_aware,
    join_salted,
    get_min_bucket_rows,
)
from readmeter.sources.scratch import cached, materialise

MAX_HUBS = 4096
RANK_STEPS_PER_WRITE = 6
# Modularity is considered converged once it improves by less than this.
MODULARITY_TOLERANCE = 1e-6


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest node) and component ``size`` for each ``node`` in the edges ``(a, b)``.

    Self-loops are ignored. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count and shorten long chains geometrically. A large
    component converges to a single star, so the joins salt the hub keys.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    pairs = links.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = materialise(pairs.filter(high != low).distinct())
    # The edge count never grows, so at most MAX_HUBS nodes can exceed this degree in any iteration.
    hub_threshold = max(
        get_min_bucket_rows(links.sparkSession), 2 * edges.count() // MAX_HUBS
    )
    converged, hubs = _check_convergence_and_find_hubs(edges, hub_threshold)
    while not converged:
        min_neighbours = edges.groupBy(high.alias("low")).agg(
            F.min("low").alias("least")
        )
        large_star = join_salted(edges, min_neighbours, "low", hubs, "high", "left")
        large_star = large_star.select(
            high, coalesce(min_neighbour, low).alias("low")
        ).distinct()
        joined = join_salted(
            large_star,
            large_star.groupBy("high").agg(F.min("low").alias("least")),
            "high",
            hubs,
            "low",
        )
        small_star = joined.select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges = materialise(small_star.distinct())
        converged, hubs = _check_convergence_and_find_hubs(edges, hub_threshold)

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = join_salted(edges, sizes, "low", hubs, "high")
    return leaves.unionByName(sizes.withColumn("high", low)).select(
        high.alias("node"), low.alias("component"), "size"
    )


def _check_convergence_and_find_hubs(
    edges: DataFrame, hub_threshold: int
) -> tuple[bool, list]:
    """Return whether the graph has converged to stars, and the nodes whose degree exceeds ``hub_threshold``.

    The graph has converged when every node with a smaller neighbour has no other neighbour.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    unconverged_count = count_if((col("is_high") == 1) & (col("degree") > 1))
    return degrees.agg(
        unconverged_count == 0,
        collect_list(when(col("degree") > hub_threshold, col("node"))),
    ).first()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from edges ``(source, target, weight)``, to a relative ``tolerance``.

    Teleportation and dangling nodes contribute the same amount to every node. Scores are scaled so that this amount
    is 1, which reduces an iteration to 1 plus the incoming contributions. If an iteration changes no score by more
    than epsilon, each score is within a relative error of epsilon of its fixed point, and normalising the scores to
    sum to 1 at most doubles that error.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance positive."
        )
    score = col("score")
    is_self_loop = isnotnull("passed_on")
    out_weights = nodes.select("node", lit(0).alias("weight")).union(
        edges.select("source", "weight")
    )
    out_weights = materialise(
        out_weights.groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    node_count = out_weights.count()
    transitions = join_skew_aware(
        edges.withColumnRenamed("source", "node"),
        out_weights,
        ["node"],
        fact_count=node_count,
    ).select(
        "node", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    # Self-loops carry each node's own values through an iteration, so each iteration needs only one join.
    propagated_share = (
        when(col("outflow") > 0, damping).otherwise(0.0).alias("passed_on")
    )
    self_loops = out_weights.select(
        "node", col("node").alias("target"), lit(0.0).alias("share"), propagated_share
    )
    links = materialise(transitions.unionByName(self_loops, allowMissingColumns=True))

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            join_skew_aware(
                links, scores.select("node", "score"), ["node"], fact_count=node_count
            )
            .groupBy(col("target").alias("node"))
            .agg(
                (1 + F.sum(score * col("share"))).alias("score"),
                F.max(when(is_self_loop, score)).alias("before"),
                F.max("passed_on").alias("passed_on"),
            )
        )

    scores = out_weights.select(
        "node", lit(1.0).alias("score"), lit(0.0).alias("before"), propagated_share
    )
    while True:
        total_score, teleport_mass, max_delta = scores.agg(
            F.sum(score),
            F.sum(score * (1 - col("passed_on"))),
            F.max(F.abs(score - col("before"))),
        ).first()
        if not node_count or max_delta <= tolerance / (2 + tolerance):
            return scores.select("node", (score / total_score).alias("score"))
        scores = scores.withColumn("score", score * (node_count / teleport_mass))
        for _ in range(RANK_STEPS_PER_WRITE):
            scores = update_scores(scores)
        scores = materialise(scores)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected edges ``(a, b, weight)`` a ``community``, labelled by its smallest node.

    Uses the Louvain method (Blondel et al., 2008): move each node to the neighbouring community with the largest
    modularity gain, contract each community into a single node, and repeat until modularity stops improving.
    """
    directions = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    edges = materialise(edges.select("a", "b", "weight"))
    numbering = Numbering.of(edges.select(explode(array("a", "b"))))
    graph = _merge_parallel_edges(
        numbering.encode(edges, "a", "b").select(inline(directions), "weight")
    )
    membership = graph.select("node").distinct().withColumn("member", col("node"))
    node_count = numbering.size
    total_weight = graph.agg(F.sum("weight")).first()[0]
    while (
        node_count
        and (assignments := _move_nodes(graph, node_count, total_weight)) is not None
    ):
        neighbour_assignments = assignments.select(
            col("node").alias("other"), col("community").alias("other_community")
        )
        labelled_edges = join_skew_aware(
            graph, assignments, ["node"], fact_count=node_count
        )
        labelled_edges = join_skew_aware(
            labelled_edges, neighbour_assignments, ["other"], fact_count=node_count
        )
        graph = _merge_parallel_edges(
            labelled_edges.select("community", "other_community", "weight").toDF(
                *graph.columns
            )
        )
        membership = join_skew_aware(membership, assignments, ["node"]).select(
            col("community").alias("node"), "member"
        )
        node_count = graph.select("node").distinct().count()

    membership = materialise(membership)
    labels = membership.groupBy("node").agg(F.min("member").alias("community"))
    labelled_nodes = join_skew_aware(membership, labels, ["node"]).select(
        col("member").alias("node"), "community"
    )
    return numbering.decode(labelled_nodes, "node", "community")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.groupBy("node", "other").agg(
            F.sum("weight").cast("double").alias("weight")
        )
    )


def _move_nodes(
    graph: DataFrame, node_count: int, total_weight: float
) -> DataFrame | None:
    """Run Louvain's local moving phase. Return the community assignments, or None if modularity does not improve.

    Edges are partitioned by node once and cached, so each iteration broadcasts the nodes and shuffles no edges. With
    too many nodes to broadcast, a hub could overload one partition, so each iteration uses a shuffle join instead.
    """
    degrees = materialise(graph.groupBy("node").agg(F.sum("weight").alias("degree")))
    neighbours = join_skew_aware(
        graph.filter(col("node") != col("other")),
        degrees,
        ["node"],
        fact_count=node_count,
    )
    # A zero-weight self-loop makes each node's current community one of its candidates.
    edges = neighbours.unionByName(
        degrees.withColumns({"other": col("node"), "weight": lit(0.0)})
    )
    if node_count > MAX_BROADCAST_ROWS:
        return _optimise_modularity(
            materialise(edges), degrees, node_count, total_weight
        )
    with cached(edges.repartition("node")) as partitioned_edges:
        # Materialise the cache: Spark only uses its partitioning in query plans once it is populated.
        partitioned_edges.count()
        return _optimise_modularity(
            partitioned_edges, degrees, node_count, total_weight
        )


def _optimise_modularity(
    edges: DataFrame, degrees: DataFrame, node_count: int, total_weight: float
) -> DataFrame | None:
    """Return each node's community after the last iteration that improves modularity, or None if none does.

    Neighbours moving simultaneously would just swap communities, so iterations alternate between moves to smaller and
    to larger labels. Together the two directions cover every node. An iteration with no gain is discarded.
    """
    community, best_community, is_current, degree = map(
        col, ("community", "wanted", "stays", "degree")
    )
    gain = (
        col("weight")
        - degree
        * (col("volume") - when(is_current, degree).otherwise(0.0))
        / total_weight
    )

    def evaluate_assignments(
        assignments: DataFrame,
    ) -> tuple[DataFrame, float, list[bool]]:
        """Return each node's best community (``wanted``), modularity up to a constant, and pending move directions."""
        neighbour_assignments = assignments.select(
            col("node").alias("other"), "community"
        )
        candidates = (
            join_skew_aware(
                edges, neighbour_assignments, ["other"], fact_count=node_count
            )
            .groupBy("node", "degree", "community")
            .agg(
                F.sum("weight").alias("weight"),
                bool_or(equal_null("node", "other")).alias("stays"),
            )
        )
        volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
        evaluated = materialise(
            join_skew_aware(candidates, volumes, ["community"], fact_count=node_count)
            .groupBy("node", "degree")
            .agg(
                F.max(when(is_current, community)).alias("community"),
                F.max(when(is_current, gain)).alias("gain"),
                F.max(struct(gain, is_current, community))["community"].alias("wanted"),
            )
        )
        is_downward = when(best_community != community, best_community < community)
        return (
            evaluated,
            *evaluated.agg(
                F.sum("gain") / total_weight, collect_set(is_downward)
            ).first(),
        )

    initial, modularity, directions = evaluate_assignments(
        degrees.withColumn("community", col("node"))
    )
    best, move_downward = initial, False
    while directions:
        move_downward = directions[0] if len(directions) == 1 else not move_downward
        directions.remove(move_downward)
        new_community = when(
            (best_community < community) == move_downward, best_community
        ).otherwise(community)
        trial = evaluate_assignments(
            best.select("node", "degree", new_community.alias("community"))
        )
        if trial[1] > modularity + MODULARITY_TOLERANCE:
            best, modularity, directions = trial
    return None if best is initial else best.select("node", "community")
