"""Graphs over members: the referral forest (sponsor links) and identity
clusters (members linked by shared email addresses).

Both are iterative DataFrame jobs: pointer jumping for the referral chains
(about log2(depth) joins), path doubling for downline sums (as many rounds),
and min-label propagation with pointer jumping for the identity clusters. Every iteration only
carries the rows that are still moving, and each iteration's result is
materialized so the plans stay short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import js_trim, norm_email
from memberflow.session import cut_lineage, materialize



def sponsor_links(members: DataFrame) -> DataFrame:
    """(id, sponsor_id): the member with the smallest id whose upper-cased
    refid equals the member's trimmed, upper-cased referredby; null when none
    matches, the code is blank, or the member names its own code."""
    code = F.upper(js_trim("referredby"))
    m = members.select("id", F.upper("refid").alias("own"), code.alias("code"))
    owners = (members.filter(F.col("refid").isNotNull())
              .groupBy(F.upper("refid").alias("code")).agg(F.min("id").alias("sponsor_id")))
    j = m.join(owners, "code", "left")
    valid = (F.col("code").isNotNull() & (F.col("code") != "")
             & (F.col("own").isNull() | (F.col("own") != F.col("code"))))
    return j.select("id", F.when(valid, F.col("sponsor_id")).alias("sponsor_id"))


def _jump(links: DataFrame):
    """Pointer jumping over the sponsor links.

    Returns (state, cyclic) where state has id, sponsor_id, done, depth,
    root_id (done rows reach a member without a sponsor) and ``cyclic``
    lists (id, cycle_id) for members that lie on a cycle.
    """
    s = links.select(
        "id", "sponsor_id",
        F.coalesce(F.col("sponsor_id"), F.col("id")).alias("anc"),
        F.when(F.col("sponsor_id").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.col("sponsor_id").isNull().alias("root_self"),
        F.least(F.col("id"), F.coalesce("sponsor_id", "id")).alias("low"))
    # done: anc has no sponsor.
    roots = links.filter(F.col("sponsor_id").isNull()).select(F.col("id").alias("anc"), F.lit(True).alias("anc_root"))
    s = (s.join(roots, "anc", "left").withColumn("done", F.coalesce("anc_root", F.lit(False)))
         .drop("anc_root", "root_self"))
    s = materialize(s)
    finished = s.filter("done")
    moving = materialize(s.filter(~F.col("done")))
    n_moving = moving.count()
    parts = [finished]
    rounds = 0
    limit = max(1, math.ceil(math.log2(max(n_moving, 1))) + 2)
    cyc_rounds = 0
    while n_moving > 0:
        rounds += 1
        nxt = moving.alias("a").join(
            s.select(F.col("id").alias("b_id"), F.col("anc").alias("b_anc"), F.col("dist").alias("b_dist"),
                     F.col("done").alias("b_done"), F.col("low").alias("b_low")),
            F.col("a.anc") == F.col("b_id"), "left")
        nxt = nxt.select(
            "id", "sponsor_id", F.col("b_anc").alias("anc"), (F.col("dist") + F.col("b_dist")).alias("dist"),
            F.least("low", "b_low").alias("low"), F.col("b_done").alias("done"))
        nxt = cut_lineage(nxt)
        new_done = nxt.filter("done")
        still = materialize(nxt.filter(~F.col("done")))
        n_new = new_done.count()
        n_still = still.count()
        parts.append(new_done)
        s = cut_lineage(s.join(nxt.select("id", F.col("anc").alias("n_anc"), F.col("dist").alias("n_dist"),
                                          F.col("done").alias("n_done"), F.col("low").alias("n_low")), "id", "left")
                        .select("id", "sponsor_id", F.coalesce("n_anc", "anc").alias("anc"),
                                F.coalesce("n_dist", "dist").alias("dist"),
                                F.coalesce("n_done", "done").alias("done"),
                                F.coalesce("n_low", "low").alias("low")))
        moving, n_moving = still, n_still
        if n_new == 0:
            cyc_rounds += 1
            if cyc_rounds >= limit:
                break
    state = parts[0]
    for p in parts[1:]:
        state = state.unionByName(p)
    state = state.select("id", "sponsor_id", "done", "dist", "anc")
    # After enough doublings, the pointer of a member that never reaches a
    # root sits on its cycle, and "low" covers the whole cycle.
    on_cycle = moving.select(F.col("anc").alias("id")).distinct()
    cyclic = on_cycle.join(moving.select("id", F.col("low").alias("cycle_id")), "id")
    return state, cyclic, moving.select("id", F.col("anc").alias("cycle_node"))


def referral_depth(members: DataFrame) -> DataFrame:
    """id, sponsor_id, depth (links to a member without sponsor) and root_id;
    depth and root are null for members whose chain runs into a cycle."""
    links = materialize(sponsor_links(members))
    state, _, _ = _jump(links)
    out = links.join(state.select("id", "done", "dist", "anc"), "id", "left")
    done = F.coalesce(F.col("done"), F.lit(False))
    return out.select("id", "sponsor_id", F.when(done, F.col("dist")).cast("int").alias("depth"),
                      F.when(done, F.col("anc")).alias("root_id"))


def _off_cycle_parents(links: DataFrame, on_cycle_ids: DataFrame) -> DataFrame:
    """(id, sponsor_id) links between members that both lie off every cycle."""
    cyc_flag = on_cycle_ids.select(F.col("id").alias("sponsor_id"), F.lit(True).alias("sp_cyclic"))
    up = links.join(cyc_flag, "sponsor_id", "left").filter(F.col("sp_cyclic").isNull())
    up = up.filter(F.col("sponsor_id").isNotNull()).join(
        on_cycle_ids.select(F.col("id"), F.lit(True).alias("self_cyc")), "id", "left") \
        .filter(F.col("self_cyc").isNull()).select("id", "sponsor_id")
    return materialize(up)


def _sum_up_levels(parent: DataFrame, weights: DataFrame, group_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """(anc, *group_cols, *value_cols, levels): the values summed over every
    strict descendant of ``anc`` along acyclic ``parent`` links, and the
    depth of its deepest descendant.

    Path doubling, about log2(depth) rounds however deep the chains run.
    After round k each member holds the sums of its descendants at distances
    1 .. 2^k, the deepest of them within that reach, and its ancestor at
    distance exactly 2^k. The next round adds, to each member, the sums of
    the members 2^k below it, which cover distances 2^k + 1 .. 2^(k+1), and
    doubles the ancestor pointers. Every step is a grouped sum or max per
    ancestor, so a sponsor with a huge downline is one row per group.
    """
    sums = [F.sum(c).alias(c) for c in value_cols]
    d = cut_lineage(weights.join(parent, "id")
                    .groupBy(F.col("sponsor_id").alias("node"), *group_cols).agg(*sums))
    m = cut_lineage(parent.groupBy(F.col("sponsor_id").alias("node")).agg(F.lit(1).alias("lv")))
    anc = cut_lineage(parent.select(F.col("id").alias("node"), F.col("sponsor_id").alias("anc")))
    step = 1
    while not anc.isEmpty():
        moved = d.join(anc, "node").groupBy(F.col("anc").alias("node"), *group_cols).agg(*sums)
        deeper = (anc.join(m, "node", "left")
                  .groupBy(F.col("anc").alias("node"))
                  .agg(F.max(F.lit(step) + F.coalesce(F.col("lv"), F.lit(0))).alias("lv")))
        up = anc.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"))
        d = cut_lineage(d.unionByName(moved).groupBy("node", *group_cols).agg(*sums))
        m = cut_lineage(m.unionByName(deeper).groupBy("node").agg(F.max("lv").alias("lv")))
        anc = cut_lineage(anc.join(up, "anc").select("node", F.col("anc2").alias("anc")))
        step *= 2
    return (d.join(m, "node", "left")
            .select(F.col("node").alias("anc"), *group_cols, *value_cols, F.col("lv").alias("levels")))


def _cycle_reach(links: DataFrame):
    """(on_cycle_ids, reach_ids): members on a cycle with their cycle id, and
    (id, cycle_id) for every member whose chain runs into that cycle."""
    _, cyclic, reaches = _jump(links)
    cyclic = materialize(cyclic)
    reach_ids = (reaches.join(cyclic.withColumnRenamed("id", "cycle_node"), "cycle_node")
                 .select("id", "cycle_id").distinct())
    return cyclic.select("id", "cycle_id"), reach_ids


def referral_downline(members: DataFrame) -> DataFrame:
    """id, direct sponsees, whole downline size and its number of levels."""
    links = materialize(sponsor_links(members))
    on_cycle_ids, reach_ids = _cycle_reach(links)
    direct = links.filter(F.col("sponsor_id").isNotNull()).groupBy(F.col("sponsor_id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("direct"))
    # Members on a cycle: everyone whose chain enters their cycle, but themselves.
    members_of_cycle = reach_ids.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("reach"))
    cyc_rows = on_cycle_ids.join(members_of_cycle, "cycle_id").select(
        "id", (F.col("reach") - 1).cast("bigint").alias("c_downline"))
    # Members off cycles: count every member below along the links that stay
    # off cycles (a chain stops at a member without sponsor or at a cycle).
    parent = _off_cycle_parents(links, on_cycle_ids)
    tree = (_sum_up_levels(parent, parent.select("id", F.lit(1).cast("bigint").alias("n")), [], ["n"])
            .select(F.col("anc").alias("id"), F.col("n").alias("t_downline"), F.col("levels").alias("t_levels")))
    out = (links.select("id").join(direct, "id", "left").join(tree, "id", "left").join(cyc_rows, "id", "left"))
    is_cyc = F.col("c_downline").isNotNull()
    downline = F.when(is_cyc, F.col("c_downline")).otherwise(F.coalesce("t_downline", F.lit(0))).cast("bigint")
    levels = F.when(is_cyc, F.lit(None)).otherwise(F.coalesce("t_levels", F.lit(0))).cast("int")
    return out.select("id", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
                      downline.alias("downline"), levels.alias("levels"))


def downline_totals(members: DataFrame, weights: DataFrame, group_cols: list[str],
                    value_cols: list[str]) -> DataFrame:
    """Per member and group: its own values and their sum over its whole
    downline (every member below it, not itself).

    ``weights`` holds (id, *group_cols, *value_cols), at most one row per
    member and group. A member on a sponsor cycle has as downline everyone
    whose chain runs into that cycle, but itself. Rows with nothing of
    their own and nothing below are left out.
    """
    links = materialize(sponsor_links(members))
    on_cycle_ids, reach_ids = _cycle_reach(links)
    weights = materialize(weights)
    sums = [F.sum(c).alias(c) for c in value_cols]
    # Cycles: the whole reach of the cycle, less the member's own values.
    cyc_total = (reach_ids.join(weights, "id").groupBy("cycle_id", *group_cols).agg(*sums))
    own = weights.select("id", *group_cols, *[F.col(c).alias("_own_" + c) for c in value_cols])
    cyc_rows = (on_cycle_ids.join(cyc_total, "cycle_id")
                .join(own, ["id", *group_cols], "left")
                .select("id", *group_cols, *[(F.col(c) - F.coalesce("_own_" + c, F.lit(0))).alias(c)
                                              for c in value_cols]))
    parent = _off_cycle_parents(links, on_cycle_ids)
    tree = (_sum_up_levels(parent, weights, group_cols, value_cols)
            .select(F.col("anc").alias("id"), *group_cols, *value_cols))
    below = tree.unionByName(cyc_rows)
    out = own.join(below, ["id", *group_cols], "full_outer")
    return out.select("id", *group_cols,
                      *[F.coalesce("_own_" + c, F.lit(0)).alias("own_" + c) for c in value_cols],
                      *[F.coalesce(c, F.lit(0)).alias("downline_" + c) for c in value_cols])


def identity_clusters(members: DataFrame, aliases: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Connected components of members linked by a shared address."""
    nodes = (members.select(F.col("id").alias("user_id"))
             .unionByName(aliases.select("user_id"))
             .unionByName(checkouts.filter(F.col("user_id").isNotNull()).select("user_id"))
             .filter(F.col("user_id").isNotNull()).distinct())
    addr = (members.select(F.col("id").alias("user_id"), norm_email("email").alias("a"))
            .unionByName(aliases.select("user_id", norm_email("email").alias("a")))
            .unionByName(checkouts.filter(F.col("user_id").isNotNull())
                         .select("user_id", norm_email("email").alias("a")))
            .filter((F.col("a") != "") & F.col("user_id").isNotNull()).distinct())
    # Only addresses shared by two or more nodes create links.
    shared = addr.groupBy("a").agg(F.countDistinct("user_id").alias("k")).filter(F.col("k") > 1).select("a")
    edges = materialize(addr.join(shared, "a", "left_semi"))
    label = materialize(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    rounds = 0
    while True:
        rounds += 1
        a_lab = edges.join(label, "user_id").groupBy("a").agg(F.min("label").alias("al"))
        new = (edges.join(a_lab, "a").groupBy("user_id").agg(F.min("al").alias("nl"))
               .join(label, "user_id").select("user_id", F.least("label", "nl").alias("label"),
                                              (F.col("nl") < F.col("label")).alias("changed")))
        # Pointer jumping: a label is a member of the same cluster, so taking
        # the label's own label is safe and halves the remaining distance;
        # long chains of linked accounts settle in about log2(length) rounds.
        hop = new.select(F.col("user_id").alias("label"), F.col("label").alias("label2"))
        new = (new.join(hop, "label", "left")
               .select("user_id", F.least("label", F.coalesce("label2", "label")).alias("label"), "changed"))
        new = cut_lineage(new)
        changed = new.filter("changed").limit(1).count()
        label = new.select("user_id", "label")
        if changed == 0:
            break
    lab = nodes.join(label, "user_id", "left").select(
        "user_id", F.coalesce("label", "user_id").alias("cluster_id"))
    sizes = lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return lab.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")
