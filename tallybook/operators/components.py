"""Connected components over a (member, group) link table, as Spark jobs.

Members linked through a shared group (customers through a shared account) end
in one component labelled by its smallest member. Each round gives every group
the smallest label of its members and every member the smallest label of its
groups, both as map-side combined ``min`` aggregates. Then each label takes its
own label's label, which roughly halves chain lengths per round. Rounds repeat
until no label changes. A large component shares one label, so that last step
joins on (label, salt), and so do the members of groups with over a thousand
links and a thousandth of all. Tables as long as the labels are joined by sorting:
salted copies compress so well that Spark would take them for small, and every
round would send them through its driver. Labels are checkpointed to the session's reliable
checkpoint folder every round: a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.storage import checkpoint_dir

SALTS = 16
HOT_SHARE = 1000

c = F.col


def connected_components(links: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component) for every non-null member of ``links``; component = smallest member reachable."""
    checkpoint_dir(links.sparkSession)
    edges = links.select(c(member).alias("m"), c(group).alias("g")).where(c("m").isNotNull() & c("g").isNotNull()).distinct().checkpoint()
    sizes = edges.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    hot = [r.g for r in sizes.where(c("n") * HOT_SHARE >= F.lit(edges.count())).where(c("n") > HOT_SHARE).collect()]  # a thousand at most
    is_hot = c("g").isin(hot) if hot else F.lit(False)
    spread = edges.withColumn("salt", F.when(is_hot, F.pmod(F.hash("m"), F.lit(SALTS))).otherwise(0))
    labels = edges.groupBy("m").agg(F.first("m").alias("label"), F.lit(False).alias("moved"))
    while True:
        per_group = edges.join(labels.hint("merge"), "m").groupBy("g").agg(F.min("label").alias("gl"))
        per_group = per_group.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))))
        per_member = spread.join(per_group.hint("merge"), ["g", "salt"]).groupBy("m").agg(F.min("gl").alias("ml"))
        stepped = labels.select("m", c("label").alias("old")).join(per_member.hint("merge"), "m").select("m", "old", F.least("old", "ml").alias("label"))
        in_use = stepped.select(c("label").alias("m")).distinct()
        parents = stepped.join(in_use.hint("merge"), "m").select(c("m").alias("label"), c("label").alias("parent"), F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt"))
        salted = stepped.withColumn("salt", F.pmod(F.hash("m"), F.lit(SALTS)))
        labels = (salted.join(parents.hint("merge"), ["label", "salt"])
                  .select("m", c("parent").alias("label"), (c("parent") != c("old")).alias("moved")).checkpoint())
        if labels.where("moved").isEmpty():
            return labels.select(c("m").alias(member), c("label").alias("component"))
