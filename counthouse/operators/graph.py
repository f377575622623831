"""Graph algorithms built from joins and aggregations, without collecting any node's adjacency list.

Each iteration resumes from a checkpoint table, which keeps query plans short and limits recomputation
after executor loss to one iteration. Checkpoints are deleted as soon as they are no longer needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from counthouse.functions.money import coalesce_zero, safe_divide
from counthouse.operators.skew import join_lookup, get_shuffle_partitions
from counthouse.workspace import IterationCheckpointer, materialize

JOINS_PER_PLAN = 8
EDGES_PER_SHARD = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the `source`-`target` edges with the smallest node in its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"):
    each iteration merges every node into the neighbour with the smallest hash. The graph shrinks by
    a constant fraction, so the iteration count is logarithmic in its size regardless of its diameter.
    """
    checkpoint = IterationCheckpointer()
    edges = checkpoint(_to_undirected(edges))
    mappings = [_choose_representatives(edges, seed=0)]
    while not (edges := checkpoint(_contract(edges, mappings[-1]))).isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))

    labels = mappings.pop()
    while mappings:
        final_labels = labels.selectExpr(
            "node AS representative", "representative AS final"
        )
        labels = join_lookup(
            mappings.pop(), final_labels, "representative", "left"
        ).select("node", coalesce("final", "representative").alias("representative"))
        if len(mappings) % JOINS_PER_PLAN == 0:
            labels = checkpoint(labels)
    component_ids = labels.groupBy("representative").agg(
        F.min("node").alias("component")
    )
    return join_lookup(labels, component_ids, "representative").select(
        "node", "component"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.selectExpr(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(source, target).alias("offer"),
    )
    min_neighbours = candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("neighbour")
    )
    # One pointer-jumping step costs a join over the nodes but saves iterations over the edges.
    next_hops = min_neighbours.selectExpr(
        "node AS neighbour", "neighbour AS representative"
    )
    return materialize(
        join_lookup(min_neighbours, next_hops, "neighbour").drop("neighbour")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("representative", endpoint)
    return _to_undirected(edges.where("source <> target"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow `parent` pointers to find each `node`'s `root` and the number of `steps` to it.

    `parents` has one row per node that has a parent. Root and steps are null for nodes that are in
    or lead into a cycle. Pointer jumping doubles the distance covered in each iteration and resolves
    at least one path while any is still resolvable, so an iteration without progress leaves only cycles.
    """
    checkpoint = IterationCheckpointer()
    paths = checkpoint(
        parents.selectExpr("node", "parent AS root", "1L AS steps", "false AS ended")
    )
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hops = paths.selectExpr(
            "node AS root", "struct(root, steps, ended) AS onward"
        )
        extended_paths = (
            paths.where("NOT ended")
            .join(next_hops, "root", "left")
            .selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "steps + coalesce(onward.steps, 0) AS steps",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        paths = checkpoint(paths.where("ended").unionByName(extended_paths))
        unresolved_count, previous_count = (
            paths.where("NOT ended").count(),
            unresolved_count,
        )
    return paths.selectExpr(
        "node", "if(ended, root, NULL) AS root", "if(ended, steps, NULL) AS steps"
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from distinct `source`-`target` edges with a `weight`.

    The scores of dangling nodes (no outgoing edges) are spread evenly over all nodes. Links are partitioned
    once, with high-degree nodes split across shards, so each iteration shuffles only the scores.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, sent)"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(F.sum("sent").alias("sent"), count("sent").alias("links"))
        .withColumn("shards", ceil(col("links") / links_per_shard))
    )
    node_count, link_count = nodes.agg(count("*"), F.sum("links")).first()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")
    num_partitions = min(
        link_count // links_per_shard + 1, get_shuffle_partitions(edges)
    )
    links = (
        edges.withColumnRenamed("source", "node")
        .join(nodes, "node")
        .select(
            "node",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            safe_divide("weight", "sent").alias("share"),
        )
        .repartition(num_partitions, "node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    scores = nodes.select("node", "shards", lit(1 / node_count).alias("score"))
    checkpoint = IterationCheckpointer()
    try:
        for _ in range(iterations):
            scores = checkpoint(_propagate_scores(scores, links, node_count, damping))
    finally:
        links.unpersist()
    return scores.drop("shards")


def _propagate_scores(
    scores: DataFrame, links: DataFrame, node_count: int, damping: float
) -> DataFrame:
    contributions = (
        scores.where("shards > 0")
        .selectExpr("node", "score", "explode(sequence(0, shards - 1)) AS shard")
        .join(links, ["node", "shard"])
        .selectExpr("target AS node", "0L AS shards", "score * share AS received")
    )
    dangling_mass = (
        scores.where("shards = 0").agg(coalesce_zero(F.sum("score"))).scalar()
    )
    incoming_score = col("received") + dangling_mass / node_count
    return (
        contributions.unionByName(scores.selectExpr("node", "shards", "0D AS received"))
        .groupBy("node")
        .agg(F.max("shards").alias("shards"), F.sum("received").alias("received"))
        .select(
            "node",
            "shards",
            ((1 - damping) / node_count + damping * incoming_score).alias("score"),
        )
    )


def find_earliest_arrivals(
    start_nodes: DataFrame, edges: DataFrame, most_steps: int
) -> DataFrame:
    """Return the earliest arrival (`at`) and fewest `steps` to each `node` over time-respecting paths.

    `start_nodes` has one `at` per `node`. A `source`-`target` edge is traversable if its `at` is strictly
    after the arrival at its source. An earlier arrival can use every edge that a later one can, so
    one timestamp per node is enough, and only nodes that improved in the previous step are expanded.
    """
    checkpoint = IterationCheckpointer()
    reached = checkpoint(
        start_nodes.selectExpr("node", "at", "0 AS steps", "0 AS improved_in")
    )
    for step in range(1, most_steps + 1):
        frontier = reached.where(col("improved_in") == step - 1)
        if frontier.isEmpty():
            break
        arrivals = (
            edges.join(frontier.selectExpr("node AS source", "at AS since"), "source")
            .where("at > since")
            .selectExpr("target AS node", "at")
            .withColumns({"steps": lit(step), "improved_in": lit(step)})
        )
        reached = checkpoint(
            reached.unionByName(arrivals)
            .groupBy("node")
            .agg(
                F.min("at").alias("at"),
                F.min("steps").alias("steps"),
                F.min(struct("at", "improved_in"))["improved_in"].alias("improved_in"),
            )
        )
    return reached.drop("improved_in")
