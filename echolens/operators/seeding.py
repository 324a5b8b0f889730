"""Choosing a campaign's authors by the new followers that each one adds.

Greedy choice for greatest coverage: audiences overlap, so an author counts only
with the followers whom those chosen before do not reach.  The uncovered follow
edges are spread over the cluster and shrink with each choice; only one row a
campaign says who was chosen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.operators.network import clean_follows
from echolens.session import cut_lineage

SEED_COLUMNS = ("campaign_id", "rank", "topic", "author_id", "cost_cents", "new_followers", "total_reach", "budget_left")


def campaign_seed_authors(typed: DataFrame, follows: DataFrame, prices: DataFrame, campaigns: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` authors for each campaign, in the order of choice, within its budget.

    Each choice is the affordable author of the campaign's topic with most followers
    not yet covered; ties go to the lower price, then the lower id.
    """
    authors = typed.select("topic", "author_id").distinct().join(prices.where("cost_cents >= 0").select("author_id", "cost_cents"), "author_id")
    state = campaigns.select("campaign_id", "topic", F.col("budget_cents").alias("budget_left"), F.lit(0).cast("long").alias("total_reach"))
    offers = authors.join(state, "topic").where(F.col("cost_cents") <= F.col("budget_left")).select("campaign_id", "author_id", "cost_cents")
    audience = clean_follows(follows).select(F.col("followee_id").alias("author_id"), "follower_id")
    uncovered = cut_lineage(offers.join(audience, "author_id"))

    choices = []
    for rank in range(1, k + 1):
        gains = uncovered.groupBy("campaign_id", "author_id", "cost_cents").agg(F.count("*").alias("new_followers"))
        first = F.struct("new_followers", -F.col("cost_cents"), -F.col("author_id"))
        best = gains.groupBy("campaign_id").agg(F.max_by(F.struct("author_id", "cost_cents", "new_followers"), first).alias("best")).select("campaign_id", "best.*")
        chosen = cut_lineage(best.join(state, "campaign_id").select(
            "campaign_id", F.lit(rank).alias("rank"), "topic", "author_id", "cost_cents", "new_followers",
            (F.col("total_reach") + F.col("new_followers")).alias("total_reach"), (F.col("budget_left") - F.col("cost_cents")).alias("budget_left")))
        choices.append(chosen)
        if rank == k or chosen.isEmpty():
            break
        state = chosen.select("campaign_id", "topic", "budget_left", "total_reach")  # a campaign without a choice is done
        covered = uncovered.join(chosen.select("campaign_id", "author_id"), ["campaign_id", "author_id"], "left_semi").select("campaign_id", "follower_id")
        left = uncovered.join(covered, ["campaign_id", "follower_id"], "left_anti").join(state.select("campaign_id", "budget_left"), "campaign_id")
        uncovered = cut_lineage(left.where(F.col("cost_cents") <= F.col("budget_left")).drop("budget_left"))
    return reduce(DataFrame.union, choices).select(*SEED_COLUMNS)
