"""Link registrations that belong to one person.

Two registrations are linked when they share a normalised e-mail, or the same
normalised first and last name with the same birth date. Clusters are the
connected components of these links, to any depth.

The graph is bipartite: registrations on one side, link values on the other,
with at most two edges per registration. Components are found by min-label
propagation: every value takes the least label among its registrations, and
every registration the least label among its values, until nothing changes.
No pair of registrations is ever materialised, so a value shared by a third
of all rows costs one grouped row, not a quadratic blow-up. Most values belong
to a single registration and link nothing: they are left out first, so the
rounds only handle registrations that share a value. Each round is
written to the shared checkpoint folder to cut the lineage, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalized_email
from ..session import checkpoint_root


def link_edges(patients: DataFrame) -> DataFrame:
    """(patient_id, link) edges: one per non-NULL e-mail and one per complete name + birth date."""
    people = patients.where(F.col("patient_id").isNotNull())
    email = people.where(F.col("email").isNotNull()).select(
        "patient_id", F.concat(F.lit("e:"), normalized_email("email")).alias("link")
    )
    named = people.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull()
    ).select(
        "patient_id",
        F.concat_ws(
            "\u0001",
            F.lit("n:"),
            F.lower(F.trim("first_name")),
            F.lower(F.trim("last_name")),
            F.col("date_of_birth").cast("string"),
        ).alias("link"),
    )
    return email.unionByName(named)


def shared_links(edges: DataFrame) -> DataFrame:
    """The edges whose link belongs to several registrations; no other edge connects anything."""
    shared = (
        edges.groupBy("link")
        .agg(F.min("patient_id").alias("lo"), F.max("patient_id").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("link")
        .checkpoint()  # else a link on very many registrations could not be split in the join
    )
    return edges.join(shared, "link", "left_semi").distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(patient_id, label): the least patient_id reachable from each node.

    Runs until no label changes: at most the graph diameter plus one rounds,
    usually far fewer thanks to pointer jumping.
    """
    checkpoint_root(nodes.sparkSession)
    edges = shared_links(edges.checkpoint()).checkpoint()
    labels = edges.select("patient_id", F.col("patient_id").alias("label")).distinct().checkpoint(eager=True)
    while True:
        link_label = edges.join(labels, "patient_id").groupBy("link").agg(F.min("label").alias("label")).checkpoint()
        offered = edges.join(link_label, "link").select("patient_id", "label")
        merged = labels.unionByName(offered).groupBy("patient_id").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a node of the same component, so
        # taking its label too shortens long chains geometrically.
        jumped = merged.join(
            merged.select(F.col("patient_id").alias("label"), F.col("label").alias("_via")), "label", "left"
        )
        new = jumped.select(
            "patient_id", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "patient_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    return nodes.select("patient_id").distinct().join(labels, "patient_id", "left").select(
        "patient_id", F.coalesce("label", "patient_id").alias("label")).checkpoint()


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """One row per patient_id: cluster_id (least patient_id of its cluster) and cluster_size."""
    nodes = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    labels = connected_labels(nodes, link_edges(patients))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return labels.join(sizes, "label").select(
        "patient_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
