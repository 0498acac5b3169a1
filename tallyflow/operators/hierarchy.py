"""Walking parent links (manager chains) with pointer jumping.

A hierarchy is given as one row per node with the node's parent. Both
operators below run in O(log depth) rounds of joins rather than one round per
level: each round every pending node jumps to its ancestor's ancestor, so the
distance covered doubles. Each round's state is checkpointed to the shared
checkpoint folder, which keeps lineage short and survives lost executors.

The joins look up one row per node, so a node that is the target of many
links (a manager with many reports) skews only the probing side, which
adaptive execution splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import ensure_checkpoint_dir

PENDING, ROOT, DEAD = "U", "R", "D"


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_tops(links: DataFrame) -> DataFrame:
    """Depth and top of each node's chain of parent links.

    ``links`` has ``node`` (unique), ``parent`` and ``is_root``. A root ends
    its chain (depth 0, its own top). A node that is not a root and has no
    usable parent, a chain that reaches a parent which is no node, and a chain
    that visits a node twice (a cycle) give null depth and top.
    Returns ``node``, ``depth`` (int) and ``top``.
    """
    total = links.count()
    state = _checkpoint(
        links.select(
            F.col("node"),
            F.when(F.col("is_root"), F.lit(ROOT))
            .when(F.col("parent").isNull(), F.lit(DEAD))
            .otherwise(F.lit(PENDING))
            .alias("kind"),
            F.when(~F.col("is_root"), F.col("parent")).alias("anc"),
            F.when(
                ~F.col("is_root") & F.col("parent").isNotNull(), F.lit(1).cast("bigint")
            ).alias("dist"),
            F.when(F.col("is_root"), F.lit(0).cast("bigint")).alias("depth"),
            F.when(F.col("is_root"), F.col("node")).alias("top"),
        )
    )
    while not state.where(F.col("kind") == PENDING).isEmpty():
        pending = state.where(F.col("kind") == PENDING)
        target = state.select(*[F.col(c).alias("t_" + c) for c in state.columns])
        jumped = pending.join(target, pending["anc"] == target["t_node"], "left")
        length = F.col("dist") + F.col("t_dist")
        kind = (
            F.when(F.col("t_kind").isNull() | (F.col("t_kind") == DEAD), F.lit(DEAD))
            .when(F.col("t_kind") == ROOT, F.lit(ROOT))
            .when(length >= total, F.lit(DEAD))
            .otherwise(F.lit(PENDING))
        )
        stepped = jumped.select(
            "node",
            kind.alias("kind"),
            F.when(kind == PENDING, F.col("t_anc")).alias("anc"),
            F.when(kind == PENDING, length).alias("dist"),
            F.when(kind == ROOT, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(kind == ROOT, F.col("t_top")).alias("top"),
        )
        state = _checkpoint(state.where(F.col("kind") != PENDING).unionByName(stepped))
    return state.select("node", F.col("depth").cast("int").alias("depth"), "top")


def subtree_counts(links: DataFrame) -> DataFrame:
    """Direct and total descendants of every node with at least one child.

    ``links`` has ``node`` (unique) and ``parent`` (null, or an existing
    node). ``total`` counts the distinct nodes, other than the node itself,
    whose chain of parents reaches it. Returns ``node``, ``direct``, ``total``.

    Descendant counts are summed by doubling: after round k every node knows
    its 2^k-th ancestor and how many descendants lie within 2^k links of it,
    so the counts cover all depths after log2(depth) rounds. Nodes on a cycle
    are cut from their parents first (their trees are counted normally); each
    then reports every node that flows into its cycle.
    """
    links = _checkpoint(links.select("node", "parent"))
    direct = links.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("direct")
    )
    on_cycle = _cycle_members(links)
    cut = links.join(on_cycle.select("node", F.lit(True).alias("_cyc")), "node", "left").select(
        "node", F.when(F.col("_cyc").isNull(), F.col("parent")).alias("parent")
    )
    below = _descendants_by_doubling(cut)
    basins = (
        below.join(on_cycle, "node")
        .groupBy("cycle")
        .agg(F.sum(F.col("below") + 1).alias("basin"))
    )
    cycle_totals = on_cycle.join(basins, "cycle").select(
        "node", (F.col("basin") - 1).alias("cycle_total")
    )
    return (
        direct.join(below, "node", "left")
        .join(cycle_totals, "node", "left")
        .select(
            "node",
            "direct",
            F.coalesce(F.col("cycle_total"), F.col("below")).cast("bigint").alias("total"),
        )
    )


def _descendants_by_doubling(forest: DataFrame) -> DataFrame:
    """``below`` = number of descendants of each node in an acyclic forest."""
    children = forest.where(F.col("parent").isNotNull()).groupBy(
        F.col("parent").alias("node")
    ).agg(F.count(F.lit(1)).alias("c"))
    state = _checkpoint(
        forest.join(children, "node", "left").select(
            "node", F.col("parent").alias("anc"), F.coalesce("c", F.lit(0)).alias("below")
        )
    )
    while not state.where(F.col("anc").isNotNull()).isEmpty():
        # Nodes exactly 2^k links below v, with their own within-2^k counts,
        # extend v's count to 2^(k+1) links.
        gained = state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("node")).agg(
            F.sum("below").alias("gain")
        )
        hop = state.select(F.col("node").alias("h_node"), F.col("anc").alias("h_anc"))
        state = _checkpoint(
            state.join(gained, "node", "left")
            .join(hop, F.col("anc") == F.col("h_node"), "left")
            .select(
                "node",
                F.col("h_anc").alias("anc"),
                (F.col("below") + F.coalesce("gain", F.lit(0))).alias("below"),
            )
        )
    return state.select("node", "below")


def _cycle_members(links: DataFrame) -> DataFrame:
    """Nodes that lie on a cycle of parent links, with ``cycle`` = the
    smallest node of their cycle."""
    tops = chain_tops(
        links.select("node", "parent", F.col("parent").isNull().alias("is_root"))
    )
    bound = links.join(tops.where(F.col("depth").isNull()).select("node"), "node")
    if bound.isEmpty():
        return links.sparkSession.createDataFrame([], "node bigint, cycle bigint")
    size = bound.count()
    # Jump 2^k >= size links: every cycle-bound node lands on its cycle.
    state = _checkpoint(bound.select("node", F.col("parent").alias("anc")))
    span = 1
    while span < size:
        hop = state.select(F.col("node").alias("h_node"), F.col("anc").alias("h_anc"))
        state = _checkpoint(
            state.join(hop, F.col("anc") == F.col("h_node")).select("node", F.col("h_anc").alias("anc"))
        )
        span *= 2
    members = state.select(F.col("anc").alias("node")).distinct()
    # Smallest node of each cycle: minimum over the next 2^k nodes, doubling.
    ring = _checkpoint(
        members.join(bound, "node").select(
            "node", F.col("parent").alias("anc"), F.least("node", "parent").alias("cycle")
        )
    )
    span = 1
    while span < size:
        hop = ring.select(
            F.col("node").alias("h_node"), F.col("anc").alias("h_anc"), F.col("cycle").alias("h_cycle")
        )
        ring = _checkpoint(
            ring.join(hop, F.col("anc") == F.col("h_node")).select(
                "node", F.col("h_anc").alias("anc"), F.least("cycle", "h_cycle").alias("cycle")
            )
        )
        span *= 2
    return ring.select("node", "cycle")
