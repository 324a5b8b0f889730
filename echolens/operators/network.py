"""Retweet and follow graphs: edges, audiences, reach, cascades, PageRank
and connected groups.

Design notes for large graphs:

* every per-pair statistic is restricted to a bounded set first (the top-k
  influencers of a topic), so pairs per key are at most ``k * (k - 1) / 2``;
* cascades join each retweet to the users its retweeter follows *before*
  meeting the other retweets of the post, never pairing all retweets of a
  post, and resolve depths by pointer doubling (``log2(depth)`` rounds);
* iterative jobs cut their lineage every round through the session's
  checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.operators.ranking import top_k
from echolens.session import cut_lineage


# ---------------------------------------------------------------- edges

def clean_follows(follows: DataFrame) -> DataFrame:
    """Distinct ``(follower_id, followee_id)`` pairs without self-loops, with the latest crawl."""
    return (
        follows.where(
            F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()
            & (F.col("follower_id") != F.col("followee_id"))
        )
        .groupBy("follower_id", "followee_id")
        .agg(F.max("crawled_at").alias("crawled_at"))
    )


def retweet_edges(typed: DataFrame) -> DataFrame:
    """Directed edges retweeter -> author per topic."""
    rows = typed.where(
        F.col("retweeter_id").isNotNull() & F.col("author_id").isNotNull() & (F.col("retweeter_id") != F.col("author_id"))
    )
    return rows.groupBy("topic", "retweeter_id", "author_id").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("post_id").alias("posts"),
        F.min("retweeted_at").alias("first_at"),
        F.max("retweeted_at").alias("last_at"),
    )


def retweeter_activity(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("retweeter_id").isNotNull()).groupBy("topic", "retweeter_id").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("author_id").alias("authors"),
        F.count_distinct("post_id").alias("posts"),
        F.min("retweeted_at").alias("first_at"),
        F.max("retweeted_at").alias("last_at"),
    )


def top_superfans(edges: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most frequent retweeters per topic."""
    order = [F.col("retweets").desc(), F.col("retweeter_id").asc()]
    return top_k(edges, ["topic", "author_id"], order, k, salt_cols=["retweeter_id"]).select(
        "topic", "author_id", "rank", "retweeter_id", "retweets"
    )


def follow_degrees(follows: DataFrame) -> DataFrame:
    pairs = clean_follows(follows)
    out_deg = pairs.groupBy(F.col("follower_id").alias("user_id")).agg(
        F.count("*").alias("following"), F.max("crawled_at").alias("last_crawled_at")
    )
    in_deg = pairs.groupBy(F.col("followee_id").alias("user_id")).agg(F.count("*").alias("followers"))
    both = in_deg.join(out_deg, "user_id", "full")
    return both.select(
        "user_id",
        F.coalesce("followers", F.lit(0)).alias("followers"),
        F.coalesce("following", F.lit(0)).alias("following"),
        "last_crawled_at",
    )


# ------------------------------------------------------- influencer pairs

def _influencer_pairs(influencers: DataFrame) -> DataFrame:
    """All unordered pairs of a topic's influencers (bounded by k per topic)."""
    a = influencers.select("topic", F.col("author_id").alias("author_a"))
    b = influencers.select(F.col("topic").alias("_t"), F.col("author_id").alias("author_b"))
    return a.join(b, (a["topic"] == b["_t"]) & (a["author_a"] < b["author_b"])).drop("_t")


def _shared_counts(members: DataFrame, member: str, via: str) -> DataFrame:
    """Per topic and influencer pair: number of ``via`` ids linked to both.

    ``members`` holds ``(topic, member, via)`` with ``member`` restricted to
    the top-k set, so one ``via`` id yields at most ``k * (k - 1) / 2`` pairs.
    """
    l = members.select("topic", F.col(member).alias("author_a"), F.col(via).alias("_v"))
    r = members.select(F.col("topic").alias("_t"), F.col(member).alias("author_b"), F.col(via).alias("_w"))
    pairs = l.join(r, (l["topic"] == r["_t"]) & (l["_v"] == r["_w"]) & (l["author_a"] < r["author_b"]))
    return pairs.groupBy("topic", "author_a", "author_b").agg(F.count("*").alias("shared"))


def follower_overlap(influencers: DataFrame, follows: DataFrame) -> DataFrame:
    """Shared followers of each topic's top influencers."""
    pairs = clean_follows(follows).select("follower_id", "followee_id")
    inf = influencers.select("topic", "author_id")
    members = pairs.join(inf, pairs["followee_id"] == inf["author_id"]).select("topic", "author_id", "follower_id")
    sizes = members.groupBy("topic", "author_id").agg(F.count("*").alias("n"))
    shared = _shared_counts(members, "author_id", "follower_id")
    out = _influencer_pairs(inf)
    out = out.join(shared, ["topic", "author_a", "author_b"], "left")
    sa = sizes.select("topic", F.col("author_id").alias("author_a"), F.col("n").alias("followers_a"))
    sb = sizes.select("topic", F.col("author_id").alias("author_b"), F.col("n").alias("followers_b"))
    out = out.join(sa, ["topic", "author_a"], "left").join(sb, ["topic", "author_b"], "left")
    fa, fb = F.coalesce("followers_a", F.lit(0)), F.coalesce("followers_b", F.lit(0))
    sh = F.coalesce("shared", F.lit(0))
    union = fa + fb - sh
    return out.select(
        "topic", "author_a", "author_b", fa.alias("followers_a"), fb.alias("followers_b"), sh.alias("shared"),
        F.when(union > 0, sh.cast("double") / union.cast("double")).alias("jaccard"),
    )


def influencer_network(influencers: DataFrame, edges: DataFrame) -> DataFrame:
    """Retweets each way, shared retweeters and their Jaccard overlap for influencer pairs."""
    inf = influencers.select("topic", "author_id")
    to_inf = edges.join(inf, ["topic", "author_id"], "left_semi").select("topic", "author_id", "retweeter_id", "retweets")
    audience = to_inf.groupBy("topic", "author_id").agg(F.count("*").alias("n"))
    shared = _shared_counts(to_inf, "author_id", "retweeter_id")
    ia = inf.select("topic", F.col("author_id").alias("retweeter_id"))
    between = to_inf.join(ia, ["topic", "retweeter_id"], "left_semi")
    ab = between.select("topic", F.col("retweeter_id").alias("author_a"), F.col("author_id").alias("author_b"), F.col("retweets").alias("a_to_b"))
    ba = between.select("topic", F.col("author_id").alias("author_a"), F.col("retweeter_id").alias("author_b"), F.col("retweets").alias("b_to_a"))
    out = _influencer_pairs(inf)
    out = (
        out.join(ab, ["topic", "author_a", "author_b"], "left")
        .join(ba, ["topic", "author_a", "author_b"], "left")
        .join(shared, ["topic", "author_a", "author_b"], "left")
    )
    na = audience.select("topic", F.col("author_id").alias("author_a"), F.col("n").alias("_na"))
    nb = audience.select("topic", F.col("author_id").alias("author_b"), F.col("n").alias("_nb"))
    out = out.join(na, ["topic", "author_a"], "left").join(nb, ["topic", "author_b"], "left")
    a2b, b2a, sh = (F.coalesce(c, F.lit(0)) for c in ("a_to_b", "b_to_a", "shared"))
    union = F.coalesce("_na", F.lit(0)) + F.coalesce("_nb", F.lit(0)) - sh
    res = out.select(
        "topic", "author_a", "author_b", a2b.alias("a_to_b"), b2a.alias("b_to_a"), sh.alias("shared_retweeters"),
        F.when(union > 0, sh.cast("double") / union.cast("double")).alias("jaccard"),
    )
    return res.where((F.col("a_to_b") > 0) | (F.col("b_to_a") > 0) | (F.col("shared_retweeters") > 0))


# -------------------------------------------------------------- reach

def post_spreaders(typed: DataFrame) -> DataFrame:
    """``(topic, post_id, spreader)``: the author and every retweeter of a post, once each."""
    by_author = typed.where(F.col("author_id").isNotNull()).select("topic", "post_id", F.col("author_id").alias("spreader"))
    by_retweeter = typed.where(F.col("retweeter_id").isNotNull()).select("topic", "post_id", F.col("retweeter_id").alias("spreader"))
    return by_author.unionByName(by_retweeter).distinct()


def approx_cascade_reach(typed: DataFrame, follows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Reach estimated by merging one HyperLogLog sketch per spreader.

    Each user's follower set is summarised once as a sketch; a post's reach is
    the union of its spreaders' sketches, so no post ever expands into its
    full follower list.
    """
    pairs = clean_follows(follows).select("follower_id", "followee_id")
    sketches = pairs.groupBy(F.col("followee_id").alias("spreader")).agg(
        F.hll_sketch_agg("follower_id", lg_k).alias("_sk")
    )
    spreaders = post_spreaders(typed)
    posts = typed.groupBy("topic", "post_id").agg(F.count("*").alias("_rows"))
    n_spread = spreaders.groupBy("topic", "post_id").agg(F.count("*").alias("spreaders"))
    merged = (
        spreaders.join(sketches, "spreader")
        .groupBy("topic", "post_id")
        .agg(F.hll_union_agg("_sk", True).alias("_u"))
        .select("topic", "post_id", F.hll_sketch_estimate("_u").cast("double").alias("reach_estimate"))
    )
    out = posts.join(n_spread, ["topic", "post_id"], "left").join(merged, ["topic", "post_id"], "left")
    return out.select(
        "topic", "post_id", F.coalesce("spreaders", F.lit(0)).alias("spreaders"),
        F.coalesce("reach_estimate", F.lit(0.0)).alias("reach_estimate"),
    )


# ------------------------------------------------------------ cascades

def cascade_parents(typed: DataFrame, follows: DataFrame) -> DataFrame:
    """Each kept retweet with its inferred parent retweeter (null: the author).

    Kept retweets are each user's first retweet of a post, the author left
    out.  The parent is the latest earlier kept retweet, by
    ``(retweeted_at, status_id)``, whose retweeter the user follows.
    """
    rows = typed.where(F.col("retweeter_id").isNotNull() & ~F.col("retweeter_id").eqNullSafe(F.col("author_id")))
    kept = rows.groupBy("topic", "post_id", "retweeter_id").agg(
        F.min(F.struct("retweeted_at", "status_id", "author_id")).alias("_k")
    ).select("topic", "post_id", "retweeter_id", F.col("_k.retweeted_at").alias("t"), F.col("_k.status_id").alias("s"),
             F.col("_k.author_id").alias("author_id"))
    # only users who retweeted something can be a parent
    sharers = kept.select(F.col("retweeter_id").alias("followee_id")).distinct()
    pairs = clean_follows(follows).join(sharers, "followee_id", "left_semi").select("follower_id", "followee_id")
    # each kept retweet meets the users its retweeter follows ...
    cand = kept.join(pairs, kept["retweeter_id"] == pairs["follower_id"]).select(
        "topic", "post_id", "retweeter_id", "t", "s", F.col("followee_id").alias("_v")
    )
    # ... and then only those users' kept retweets of the same post
    other = kept.select(F.col("topic").alias("_t2"), F.col("post_id").alias("_p2"), F.col("retweeter_id").alias("_v2"),
                        F.col("t").alias("_tv"), F.col("s").alias("_sv"))
    earlier = (F.col("_tv") < F.col("t")) | ((F.col("_tv") == F.col("t")) & (F.col("_sv") < F.col("s")))
    linked = cand.join(
        other,
        (cand["topic"] == other["_t2"]) & (cand["post_id"] == other["_p2"]) & (cand["_v"] == other["_v2"]),
    ).where(earlier)
    parents = linked.groupBy("topic", "post_id", "retweeter_id").agg(
        F.max_by("_v", F.struct("_tv", "_sv")).alias("parent")
    )
    return kept.join(parents, ["topic", "post_id", "retweeter_id"], "left")


def cascade_depths(parents: DataFrame) -> DataFrame:
    """Depth of every kept retweet by pointer doubling.

    Each row holds an ancestor pointer and the distance to it; every round
    jumps to the ancestor's ancestor, so depth ``d`` resolves in
    ``ceil(log2(d))`` rounds.  A null pointer is the author (depth 0).
    """
    keys = ["topic", "post_id"]
    state = parents.select(*keys, "retweeter_id", F.col("parent").alias("anc"), F.lit(1).alias("dist"))
    state = cut_lineage(state)
    while True:
        open_rows = state.where(F.col("anc").isNotNull()).limit(1).count()
        if open_rows == 0:
            break
        look = state.select(
            F.col("topic").alias("_t"), F.col("post_id").alias("_p"), F.col("retweeter_id").alias("_r"),
            F.col("anc").alias("_anc"), F.col("dist").alias("_dist"),
        )
        cond = (state["topic"] == look["_t"]) & (state["post_id"] == look["_p"]) & (state["anc"] == look["_r"])
        nxt = state.join(look, cond, "left").select(
            *keys, "retweeter_id",
            F.when(F.col("anc").isNull(), F.lit(None)).otherwise(F.col("_anc")).alias("anc"),
            F.when(F.col("anc").isNull(), F.col("dist")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
        )
        state = cut_lineage(nxt)
    return state.select(*keys, "retweeter_id", F.col("dist").alias("depth"))


def cascade_depth(typed: DataFrame, follows: DataFrame) -> DataFrame:
    """Per post: kept retweets, greatest depth and retweets at depth 2 or more."""
    parents = cascade_parents(typed, follows)
    depths = cascade_depths(parents)
    authors = parents.groupBy("topic", "post_id").agg(F.max("author_id").alias("author_id"))
    agg = depths.groupBy("topic", "post_id").agg(
        F.count("*").alias("size"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("depth") >= 2).alias("non_primary"),
    )
    return agg.join(authors, ["topic", "post_id"]).select("topic", "post_id", "author_id", "size", "max_depth", "non_primary")


def cascade_summary(cascades: DataFrame) -> DataFrame:
    return cascades.groupBy("topic", "max_depth").agg(
        F.count("*").alias("posts"), F.sum("size").alias("retweets"), F.sum("non_primary").alias("non_primary")
    )


def cascade_branches(parents: DataFrame) -> DataFrame:
    """``branch`` (retweets below a kept retweet, at any distance) and ``layers`` (how far the farthest is away).

    Each row knows what lies nearer than ``2 ** n`` below it, and its ancestor at
    that distance.  A round adds what the rows at this distance know, so a chain
    of ``d`` retweets takes ``log2(d)`` rounds, and no row is paired with all its ancestors.
    """
    keys = ["topic", "post_id", "retweeter_id"]
    state = cut_lineage(parents.select(*keys, F.col("parent").alias("above"), F.lit(1).cast("long").alias("size"), F.lit(0).alias("layers")))
    distance = 1
    while not state.where(F.col("above").isNotNull()).isEmpty():
        below = state.where(F.col("above").isNotNull()).groupBy("topic", "post_id", F.col("above").alias("retweeter_id")).agg(
            F.sum("size").alias("more"), (F.max("layers") + distance).alias("deeper"))
        higher = state.select("topic", "post_id", F.col("retweeter_id").alias("above"), F.col("above").alias("next"))
        moved = state.join(below, keys, "left").join(higher, ["topic", "post_id", "above"], "left")
        state = cut_lineage(moved.select(*keys, F.col("next").alias("above"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"), F.greatest("layers", "deeper").alias("layers")))
        distance *= 2
    return state.select(*keys, (F.col("size") - 1).alias("branch"), "layers")


def amplifier_impact(typed: DataFrame, follows: DataFrame) -> DataFrame:
    """Per user and topic: the further retweets that their own retweets set off."""
    parents = cut_lineage(cascade_parents(typed, follows))
    direct = parents.where(F.col("parent").isNotNull()).groupBy("topic", "post_id", F.col("parent").alias("retweeter_id")).agg(F.count("*").alias("direct"))
    each = cascade_branches(parents).join(direct, ["topic", "post_id", "retweeter_id"], "left")
    return each.groupBy("topic", F.col("retweeter_id").alias("user_id")).agg(
        F.count("*").alias("retweets"), F.sum(F.coalesce("direct", F.lit(0))).alias("direct"), F.sum("branch").alias("triggered"), F.max("layers").alias("max_layers"))


# ------------------------------------------------------- whole-graph jobs

def weighted_retweet_graph(edges: DataFrame) -> DataFrame:
    """Edges of all topics merged: ``(src, dst, w)`` with retweets summed."""
    return edges.groupBy(F.col("retweeter_id").alias("src"), F.col("author_id").alias("dst")).agg(
        F.sum("retweets").cast("double").alias("w")
    )


def _round_result(df: DataFrame, round_no: int, cut_every: int) -> DataFrame:
    """Keep one round of an iterative job, cutting lineage every few rounds.

    The caller materialises the result (its convergence check is an action)
    before releasing the previous round.
    """
    if round_no % cut_every == 0:
        return cut_lineage(df)
    return df.persist()


def pagerank(graph: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 300,
             cut_every: int = 1) -> DataFrame:
    """PageRank by power iteration over a weighted edge list ``(src, dst, w)``.

    The rank of nodes without out-edges is spread uniformly.  All nodes without
    in-edges, such as users who retweet but are never retweeted, have the same
    rank in every round.  What each node gets from them is summed once, and the
    rounds go over the remaining nodes and the edges between these only.

    Each round is one join of ranks with the normalised edges and one
    aggregation, plus a single small action that returns both the L1 change and
    the next round's dangling mass; the loop stops when the change is below ``tol``.
    A round reads the previous ranks twice, so an uncut plan would double
    every round: lineage is cut every ``cut_every`` rounds (default: each).
    """
    g = graph.where(F.col("w") > 0)
    out_w = g.groupBy("src").agg(F.sum("w").alias("_W"))
    reached = g.select(F.col("dst").alias("node")).distinct()
    users = cut_lineage(
        out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out"), F.lit(False).alias("_in"))
        .union(reached.select("node", F.lit(False), F.lit(True)))
        .groupBy("node").agg(F.max("_out").alias("_out"), F.max("_in").alias("_in"))
    )
    n, givers = users.agg(F.count("*"), F.count_if(~F.col("_in"))).first()
    if n == 0:
        return users.select(F.col("node").alias("user_id"), F.lit(0.0).alias("pagerank"))
    norm = cut_lineage(
        g.join(out_w, "src").join(users.select(F.col("node").alias("src"), "_in"), "src")
        .select("src", "dst", (F.col("w") / F.col("_W")).alias("p"), "_in")
    )
    given = norm.where(~F.col("_in")).groupBy(F.col("dst").alias("node")).agg(F.sum("p").alias("_given"))
    norm = cut_lineage(norm.where("_in").select("src", "dst", "p"))
    ranks = cut_lineage(
        users.where("_in").join(given, "node", "left").select(
            "node", F.lit(1.0 / n).alias("pr"), "_out", F.coalesce("_given", F.lit(0.0)).alias("_given")
        )
    )
    giver = 1.0 / n  # the rank of each node without in-edges
    dangling = ranks.where(~F.col("_out")).agg(F.sum("pr")).collect()[0][0] or 0.0
    previous = None
    for i in range(1, max_rounds + 1):
        flow = norm.join(ranks.select(F.col("node").alias("src"), "pr"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("pr") * F.col("p")).alias("_flow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        received = F.coalesce("_flow", F.lit(0.0)) + F.lit(giver) * F.col("_given")
        new = ranks.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * received).alias("pr"), "_out", "_given", F.col("pr").alias("_old"),
        )
        new = _round_result(new, i, cut_every)
        stats = new.agg(
            F.sum(F.abs(F.col("pr") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("_out"), F.col("pr")).otherwise(0.0)).alias("dangling"),
        ).collect()[0]
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        change = stats["delta"] + givers * abs(base - giver)
        giver = base
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")
    return ranks.select(F.col("node").alias("user_id"), F.col("pr").alias("pagerank")).union(
        users.where(~F.col("_in")).select("node", F.lit(giver)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Least-id component label of every node of an undirected edge list.

    Alternates min-label propagation along edges with pointer jumping
    (label of the label), which converges in a few rounds even on long
    chains.  Returns ``(node, component)``.
    """
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = cut_lineage(und.where(F.col("src") != F.col("dst")).distinct())
    nodes = und.select(F.col("src").alias("node")).union(edges.select(F.col("src").alias("node"))).union(
        edges.select(F.col("dst").alias("node"))).distinct()
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:  # labels only ever fall, so this ends
        prop = und.join(labels.select(F.col("node").alias("src"), F.col("label").alias("_l")), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("_l").alias("_m"))
        step = labels.join(prop, "node", "left").select("node", F.least("label", F.coalesce("_m", F.col("label"))).alias("label"))
        jump = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("_ll")), "label", "left").select(
            "node", F.least("label", F.coalesce("_ll", F.col("label"))).alias("label")
        )
        jump = cut_lineage(jump)
        changed = jump.join(labels.select("node", F.col("label").alias("_old")), "node").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jump
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def retweet_communities(edges: DataFrame) -> DataFrame:
    g = edges.select(F.col("retweeter_id").alias("src"), F.col("author_id").alias("dst")).distinct()
    comp = connected_components(g)
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )
