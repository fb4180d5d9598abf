"""Identity resolution: group the leads that belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from leadledger.functions.text import is_non_empty
from leadledger.operators.components import MAX_EDGES_PER_TASK, connected_components
from leadledger.operators.joins import skew_join
from leadledger.operators.leads import deduplicate_leads
from leadledger.storage.scratch import materialize


def resolve_identity_groups(
    leads: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Group each tenant's leads that are transitively linked by a shared email or phone number.

    Contact keys are the graph's nodes, and each lead is an edge between its email and phone keys.
    A phone number shared by a million leads is a single node, so lead pairs are never generated.
    """

    def contact_node(key: str) -> Column:
        return when(is_non_empty(key), concat(lit(f"{key[0]}:"), key))

    email = contact_node("email_key")
    phone = contact_node("phone_key")
    edges = leads.select(
        "tenant_id", email.alias("left"), phone.alias("right")
    ).dropna()
    components = connected_components(edges, max_edges_per_task)

    node_id = coalesce(email, phone, col("lead_id").cast("string")).alias("node")
    lead_nodes = deduplicate_leads(leads).select(
        "lead_id", "tenant_id", "captured_at", node_id
    )
    members = materialize(
        skew_join(lead_nodes, components, ["tenant_id", "node"], "left")
        .withColumn("component", coalesce("component", "node"))
        .drop("node")
    )
    groups = members.groupBy("tenant_id", "component").agg(
        F.min("lead_id").alias("group_id"),
        count("*").alias("group_size"),
        F.min("captured_at").alias("first_seen"),
    )
    return skew_join(members, groups, ["tenant_id", "component"]).select(
        "lead_id", "tenant_id", "group_id", "group_size", "first_seen"
    )
