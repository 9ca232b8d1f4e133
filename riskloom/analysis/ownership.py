"""Ownership analysis: owner workload, shared-owner clusters and key-person risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from riskloom import policy
from riskloom.functions import rules
from riskloom.functions.dates import days_since
from riskloom.functions.scoring import null_as_false
from riskloom.functions.text import owner_key
from riskloom.operators.graphs import bipartite_page_rank, connected_components
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.plans.controls import rate_controls
from riskloom.sources.tables import Tables

_OWNER_ROLES = ("business_owner", "technology_owner")


def owner_workload(tables: Tables, as_of: date) -> DataFrame:
    """Count open risks, weak controls and overdue actions per owner. Unowned records share a row."""
    risks = tables.risks.select(
        owner_key("risk_owner").alias("owner"),
        rules.is_open_risk().alias("open_risks"),
        rules.is_high_risk().alias("high_risks"),
    )
    controls = rate_controls(tables).select(
        owner_key("control_owner").alias("owner"),
        lit(True).alias("total_controls"),
        (col("control_effectiveness") != policy.EFFECTIVE).alias("weak_controls"),
    )
    actions = tables.issues_actions.select(
        owner_key("action_owner").alias("owner"),
        rules.is_open_action().alias("open_actions"),
        rules.is_overdue_action(as_of).alias("overdue_actions"),
        when(rules.is_overdue_action(as_of), days_since("due_date", as_of)).alias(
            "days"
        ),
    )
    records = union_by_name([risks, controls, actions])
    return records.groupBy("owner").agg(
        *(count_if(flag).alias(flag) for flag in records.drop("owner", "days").columns),
        F.max("days").alias("oldest_overdue_days"),
    )


def ownership_clusters(tables: Tables) -> DataFrame:
    """Cluster applications that are transitively connected through shared owners.

    Owners are the nodes and each application is one edge between its two owners. This avoids a
    self-join on applications, so even a heavily skewed owner adds only one edge per application.
    """
    owner_keys = [owner_key(role) for role in _OWNER_ROLES]
    components = connected_components(tables.applications.select(*owner_keys))
    critical_flag = null_as_false(
        col("criticality") == policy.CRITICAL_APPLICATION
    ).cast("long")
    applications = tables.applications.select(
        "application_id",
        critical_flag.alias("critical"),
        coalesce(*owner_keys).alias("node"),
    )
    members = lookup_join(applications, components, "node").select(
        "application_id", "critical", coalesce("component", "node").alias("circle")
    )
    clusters = members.groupBy("circle").agg(
        F.min("application_id").alias("first_id"),
        count("*").alias("size"),
        F.sum("critical").alias("criticals"),
    )
    return lookup_join(members, clusters, "circle").select(
        "application_id",
        coalesce("first_id", "application_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
        coalesce("criticals", "critical").alias("critical_applications"),
    )


def key_person_centrality(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute owners' PageRank, linking each to applications they own or own open risks on."""
    application_owners = tables.applications.select(
        "application_id", explode(array(*map(owner_key, _OWNER_ROLES))).alias("owner")
    )
    risk_owners = tables.risks.where(rules.is_open_risk()).select(
        "application_id", owner_key("risk_owner").alias("owner")
    )
    matched_risk_owners = lookup_join(
        risk_owners, tables.applications, "application_id", "semi"
    )
    edges = application_owners.union(matched_risk_owners).dropna().distinct()
    ranks = bipartite_page_rank(edges, "owner", "application_id", iterations, damping)
    return ranks.withColumnsRenamed(
        {"degree": "application_count", "rank": "centrality"}
    )
