"""Connected components of linked keys, and clusters of duplicate reviews.

Links come from groups (reviews sharing a review id, or sharing a long body).
A group is linked as a star, every member to the group's least key, so a group
of m keys gives m - 1 edges instead of m * (m - 1) / 2 pairs. Components are
found by contraction: each round merges every node into the neighbour that a
random order puts first, which removes a constant share of the nodes of any
graph, chains included. The rounds are therefore few (logarithmic in the
largest component) and each works on a smaller graph than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import shared_dir

KEY = ["product_id", "review_id"]


def _node(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}product_id").alias("product_id"),
                    F.col(f"{prefix}review_id").alias("review_id"))


def star_edges(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """(src, dst) edges linking every member key of a group to the group's least key."""
    keyed = members.select(*group_cols, _node().alias("node")).distinct()
    centres = keyed.groupBy(*group_cols).agg(F.min("node").alias("centre"),
                                             F.count(F.lit(1)).alias("_m"))
    return (keyed.join(centres.where(F.col("_m") > 1), group_cols)
              .where(F.col("node") != F.col("centre"))
              .select(F.col("node").alias("src"), F.col("centre").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node that has a link: label is the least node of its component.

    ``edges`` has (src, dst) of one orderable type. Null ends and loops link nothing.
    """
    shared_dir(edges.sparkSession)
    links = edges.select("src", "dst").where("src != dst")
    links = links.union(links.select("dst", "src")).distinct().checkpoint()
    merges = []
    while not merges or not links.isEmpty():
        order = F.struct(F.xxhash64(F.lit(len(merges)), F.col("dst")), F.col("dst"))
        own = F.struct(F.xxhash64(F.lit(len(merges)), F.col("src")), F.col("src"))
        merged = (links.groupBy("src").agg(F.min(order).alias("first"))
                  .select(F.col("src").alias("node"),
                          F.when(own < F.col("first"), F.col("src"))
                          .otherwise(F.col("first.dst")).alias("into"))).checkpoint()
        links = (links.join(merged.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
                 .join(merged.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst")
                 .where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst"))
                 .distinct().checkpoint())
        merges.append(merged)
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("root"))
        roots = (merges.pop().join(later, "into", "left")
                 .select("node", F.coalesce("root", "into").alias("into")))
    labels = roots.groupBy("into").agg(F.min("node").alias("label"))
    return roots.join(labels, "into").select("node", "label")


def duplicate_review_clusters(reviews: DataFrame, min_body: int = 200) -> DataFrame:
    """Clusters of review keys linked by a shared review id or an identical long body.

    Bodies are compared after lower-casing, making each white-space run one
    space and trimming; only normalised bodies of ``min_body`` characters or
    more link. One row per key in a cluster of two or more keys, named by the
    cluster's least key, with the cluster size.
    """
    keyed = reviews.where(F.col("review_id").isNotNull()).select(*KEY, "body")
    norm = F.trim(F.regexp_replace(F.lower(F.col("body")), r"(?U)\s+", " "))
    # Bodies are grouped by a 256-bit digest, so the long texts themselves are
    # never shuffled.
    bodies = (keyed.select(*KEY, norm.alias("_body"))
              .where(F.length("_body") >= min_body)
              .select(*KEY, F.sha2("_body", 256).alias("_digest")))
    edges = star_edges(bodies, ["_digest"]).unionByName(star_edges(keyed, ["review_id"]))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes.where(F.col("size") >= 2), "label")
            .select(F.col("node.product_id").alias("product_id"),
                    F.col("node.review_id").alias("review_id"),
                    F.col("label.product_id").alias("cluster_product_id"),
                    F.col("label.review_id").alias("cluster_review_id"),
                    F.col("size").cast("long").alias("size")))
