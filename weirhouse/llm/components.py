"""Connected components of linked documents, labeled by their minimum id.

Based on Łącki et al., "Connected Components at Scale via Local Contractions" (2018).
Each iteration is a few joins and aggregations, so no task holds an entire graph or component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import skew_join
from weirhouse.sinks.location import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` in a materialized edge list (``a``, ``b``).

    Vertices are contracted into hubs until no edges remain. Any number of copies of a text takes
    one iteration; a chain takes a number logarithmic in its length. Each iteration is materialized
    in the workspace. Duplicate edges and self-loops are allowed.
    """
    hub_mappings = []
    while not (hub_mappings and links.isEmpty()):
        hub_mappings.append(workspace.materialize(_hubs(links, salt=len(hub_mappings))))
        links = workspace.materialize(_contract_edges(links, hub_mappings[-1]))

    components = hub_mappings.pop()
    for hubs in reversed(hub_mappings):
        merged = skew_join(
            hubs, components.toDF("hub", "later_hub"), ["hub"], "left", ["doc_id"]
        )
        components = workspace.materialize(
            merged.select("doc_id", F.coalesce("later_hub", "hub").alias("hub"))
        )
    component_ids = components.groupBy("hub").agg(F.min("doc_id").alias("component_id"))
    labels = skew_join(components, component_ids, ["hub"], "inner", ["doc_id"])
    return workspace.materialize(labels.select("doc_id", "component_id"))


def _hubs(links: DataFrame, salt: int) -> DataFrame:
    """Map each ``doc_id`` to its ``hub``, the vertex with the minimum hash within two hops."""

    def hash_vertex(vertex: str) -> Column:
        return F.xxhash64(F.lit(salt), vertex)

    symmetric_edges = links.select("a", "b").union(links.select("b", "a"))
    min_endpoint = F.when(hash_vertex("a") < hash_vertex("b"), F.col("a")).otherwise(
        F.col("b")
    )
    min_hub = F.min_by("hub", hash_vertex("hub")).alias("hub")
    one_hop_hubs = (
        symmetric_edges.withColumn("hub", min_endpoint).groupBy("b").agg(min_hub)
    )
    two_hop_hubs = skew_join(symmetric_edges, one_hop_hubs, ["b"], "inner", ["a"])
    return two_hop_hubs.groupBy(F.col("a").alias("doc_id")).agg(min_hub)


def _contract_edges(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Replace each vertex with its hub, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = skew_join(
            links, hubs.toDF(endpoint, "hub"), [endpoint], "inner", [other_endpoint]
        )
        links = joined.select(F.col("hub").alias(endpoint), other_endpoint)
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
