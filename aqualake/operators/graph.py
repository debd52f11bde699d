"""Connected components of a bipartite graph by min-label propagation with pointer jumping.

Each round propagates the smallest label through the networks (two joins of
the edge list with the labels and grouped ``min``), then lets every node take
the label of its label ("pointer jumping"), which roughly halves the distance
to the component's minimum. Labels only decrease and stay inside their
component, so the loop ends when a round changes nothing; long chains need
about log2(length) rounds instead of length rounds. The lineage is cut with a
reliable checkpoint every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.session import checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str, checkpoint_every: int = 3) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` value of its component.

    ``edges`` holds one row per link (``left``, ``right``); both are non-null.
    Returns one row per ``left`` node: ``left`` and ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    labels = links.select("l").distinct().withColumn("label", F.col("l"))
    round_no = 0
    while True:
        round_no += 1
        right_labels = links.join(labels, "l").groupBy("r").agg(F.min("label").alias("rlabel"))
        spread = links.join(right_labels, "r").groupBy("l").agg(F.min("rlabel").alias("label"))
        parents = spread.select(F.col("l").alias("_p"), F.col("label").alias("_pl"))
        jumped = spread.join(parents, spread["label"] == parents["_p"], "left").select(
            "l", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        )
        if round_no % checkpoint_every == 0:
            jumped = jumped.checkpoint()
        changed = (
            jumped.alias("n").join(labels.alias("o"), "l").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("label").alias("component"))
