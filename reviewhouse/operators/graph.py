"""Connected components of a bipartite graph (members linked through shared identifiers).

Min-label propagation: every member starts with its own id as label; each round an identifier
takes the smallest label of its members and each member the smallest label of its identifiers,
then jumps to its label's label (pointer jumping), so long chains collapse in a logarithmic
number of rounds instead of one link per round.
Rounds are joins and grouped minimums, so no pair of members sharing an identifier is ever
materialised, and a hot identifier is just a large group in a partially aggregated ``min``.
Labels are checkpointed to the shared checkpoint folder each round, which keeps the lineage short
and lets a lost executor be recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root


def connected_components(edges: DataFrame, member: str = "member", identifier: str = "identifier") -> DataFrame:
    """(member, component) where component is the smallest member id reachable through shared identifiers.

    ``edges`` holds (member, identifier) pairs; members must be comparable (e.g. bigint ids).
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(member).alias("m"), F.col(identifier).alias("i")).distinct().checkpoint()
    labels = links.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    while True:
        by_identifier = links.join(labels, "m").groupBy("i").agg(F.min("label").alias("label"))
        proposed = links.join(by_identifier, "i").groupBy("m").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, "m", "left").select(
            "m", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"))
        parents = stepped.select(F.col("m").alias("label"), F.col("label").alias("parent_label"))
        updated = (
            stepped.join(parents, "label", "left")
            .select("m", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
                    "old")
            .withColumn("changed", F.col("label") < F.col("old"))
            .checkpoint()
        )
        labels = updated.select("m", "label")
        if updated.where(F.col("changed")).limit(1).count() == 0:
            break
    return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
