"""Graph algorithms that handle arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized in the workspace to truncate lineage and survive executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weirhouse.operators.joins import skew_join
from weirhouse.sinks.location import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a ``component`` label to every ``vertex`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each vertex is relabelled
    with the minimum hash among itself and its neighbours, so the graph shrinks by a constant
    factor per iteration regardless of topology. The hash is injective on 64-bit integers, so
    collisions cannot merge unrelated vertices.
    """
    mappings = []
    remaining_edges = None
    while remaining_edges != 0:
        salt = F.lit(len(mappings))
        min_hash = F.least(F.xxhash64(salt, "a"), F.xxhash64(salt, "b"))
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("vertex"), min_hash.alias("name")
        )
        mapping = workspace.materialize(
            endpoints.groupBy("vertex").agg(F.min("name").alias("name"))
        )
        mappings.append(mapping)

        for endpoint, other in (("a", "b"), ("b", "a")):
            joined = skew_join(
                edges, mapping.toDF(endpoint, "name"), [endpoint], "inner", [other]
            )
            edges = joined.select(F.col("name").alias(endpoint), other)
        contracted = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        metrics = Observation()
        edges = workspace.materialize(
            contracted.distinct().observe(metrics, F.count("*").alias("edges"))
        )
        remaining_edges = metrics.get["edges"]

    # Label each component by the iteration that contracted it to one vertex and that vertex's ID.
    labels = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        label = F.struct(F.lit(iteration).alias("last_pass"), "name")
        if labels is not None:
            mapping = skew_join(
                mapping, labels.toDF("name", "later"), ["name"], "left", ["vertex"]
            )
            label = F.coalesce("later", label)
        labels = workspace.materialize(
            mapping.select("vertex", label.alias("component"))
        )
    return labels


def resolve_device_identities(
    device_accounts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Group devices that are transitively connected by shared accounts into identities.

    ``device_accounts`` has nullable ``device_id`` and ``account_id`` columns. Each identity uses
    its minimum device ID as its ``identity_id``.
    """
    links = workspace.materialize(
        device_accounts.filter("device_id IS NOT NULL")
        .select("device_id", "account_id")
        .distinct()
    )
    account_links = links.filter("account_id IS NOT NULL")
    # Link each account's devices to its minimum device ID (a star graph) to avoid all-pairs edges.
    hubs = workspace.materialize(
        account_links.groupBy("account_id").agg(F.min("device_id").alias("hub"))
    )
    hub_links = skew_join(account_links, hubs, ["account_id"], "inner", ["device_id"])
    edges = hub_links.filter("device_id != hub").selectExpr(
        "hub AS a", "device_id AS b"
    )
    components = connected_components(edges, workspace).toDF("device_id", "component")

    account_counts = (
        links.selectExpr("device_id", "0 AS accounts")
        .union(hubs.selectExpr("hub", "1"))
        .groupBy("device_id")
        .agg(F.sum("accounts").alias("accounts"))
    )
    singleton_label = F.struct(
        F.lit(-1).alias("last_pass"), F.col("device_id").alias("name")
    )
    devices = workspace.materialize(
        account_counts.join(components, "device_id", "left").withColumn(
            "component", F.coalesce("component", singleton_label)
        )
    )
    identities = workspace.materialize(
        devices.groupBy("component").agg(
            F.min("device_id").alias("identity_id"),
            F.count("*").alias("n_devices"),
            F.sum("accounts").alias("n_accounts"),
        )
    )
    device_identities = skew_join(
        devices, identities, ["component"], "inner", ["device_id"]
    )
    return device_identities.drop("component", "accounts")


def find_chain_roots(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Find each event's root, depth and chain state by following ``parent_event_id``.

    A chain is ``complete`` if it ends at an event with no parent, ``broken`` if a referenced parent
    is missing, and otherwise ``circular``. Uses pointer jumping: each iteration advances unresolved
    events to their ancestor's ancestor, doubling the distance covered. If an iteration resolves
    nothing, all remaining events are in a cycle or lead to one.
    """
    parents = workspace.materialize(
        events.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.min("parent_event_id").alias("parent"))
    )
    known_ids = parents.selectExpr("event_id AS parent", "true AS found")
    paths = skew_join(parents, known_ids, ["parent"], "left", ["event_id"]).selectExpr(
        "event_id",
        "CASE WHEN parent IS NULL THEN 'complete' WHEN found IS NULL THEN 'broken' END AS state",
        "if(found, parent, event_id) AS ancestor",
        "if(found, 1L, 0L) AS depth",
    )

    resolved = []
    while True:
        metrics = Observation()
        counts = F.count("*").alias("all"), F.count("state").alias("resolved")
        paths = workspace.materialize(paths.observe(metrics, *counts))
        all_paths = reduce(DataFrame.union, resolved, paths)
        if metrics.get["resolved"] in (0, metrics.get["all"]):
            break
        resolved.append(paths.filter("state IS NOT NULL"))
        next_hops = all_paths.toDF(
            "ancestor", "next_state", "next_ancestor", "next_depth"
        )
        unresolved = paths.filter("state IS NULL")
        paths = skew_join(
            unresolved, next_hops, ["ancestor"], "inner", ["event_id"]
        ).selectExpr(
            "event_id",
            "next_state AS state",
            "next_ancestor AS ancestor",
            "depth + next_depth AS depth",
        )
    return all_paths.selectExpr(
        "event_id",
        "coalesce(state, 'circular') AS chain_state",
        "if(state IS NULL, NULL, ancestor) AS root_event_id",
        "if(state IS NULL, NULL, depth) AS depth",
    )
