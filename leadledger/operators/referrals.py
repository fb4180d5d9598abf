"""Count new patients by reported referral source and roll them up the referral taxonomy."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    struct,
    when,
)

from leadledger.config import ALL, DEFAULT_SETTINGS, Settings
from leadledger.functions.numbers import exceeds_share, or_zero, ratio
from leadledger.functions.text import trimmed
from leadledger.operators.joins import skew_join
from leadledger.operators.leads import deduplicate_intakes
from leadledger.storage.scratch import materialize

# Categories that the reports reference by name.
ROOT_CATEGORY = "total_new_patients"
SELF_REFERRALS_CATEGORY = "self_referrals"
ONLINE_CATEGORY = "online"

# Taxonomies with up to this many rows are traversed in a single map value; larger ones use self-joins.
MAX_COLLECTED_NODES = 500

# Each pointer-jumping pass multiplies the length of a node's known ancestor path by this factor.
_HOPS_PER_PASS = 8

_GROUP_KEY = ("tenant_id", "month", "level", "market")


def build_lineages(tree: DataFrame) -> DataFrame:
    """Return each category as `node`, with the node itself and its ancestors in `under`.

    `sources` is the subset of `under` whose parent is the self-referrals category. The hierarchy
    may have any depth and may contain cycles. The root is included even if the taxonomy omits it.
    """
    root = tree.sparkSession.range(1, numPartitions=1).select(
        lit(ROOT_CATEGORY).alias("category")
    )
    edges = tree.unionByName(root, allowMissingColumns=True)
    if tree.count() <= MAX_COLLECTED_NODES:
        return _find_ancestors_by_map(_get_parent_links(edges.coalesce(1)))
    return _find_ancestors_by_pointer_jumping(_get_parent_links(edges))


def categorize_intakes(intakes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count `patients` per tenant, month, market and node, with the lineage from `build_lineages`.

    Intakes whose referral category is not in the taxonomy are assigned to the root.
    """
    reported_category = lower(trimmed("referral_category")).alias("said")
    intake_counts = (
        deduplicate_intakes(intakes)
        .groupBy("tenant_id", "month", "market", reported_category)
        .agg(count("*").alias("patients"))
    )
    category_lookup = taxonomy.select(col("node").alias("said"), "node")
    node_counts = skew_join(intake_counts, category_lookup, ["said"], "left").fillna(
        {"node": ROOT_CATEGORY}
    )
    return skew_join(node_counts, taxonomy, ["node"]).drop("said")


def rollup_taxonomy(categorized: DataFrame) -> DataFrame:
    """Sum monthly patients per category, with descendants (`patients`) and without (`own_patients`)."""
    return (
        categorized.withColumn("category", explode("under"))
        .groupBy("tenant_id", "month", "category")
        .agg(
            F.sum("patients").alias("patients"),
            _sum_patients_where(col("node") == col("category")).alias("own_patients"),
        )
    )


def self_referral_composition(categorized: DataFrame) -> DataFrame:
    """Compute each source's share of monthly self-referred patients, by market and overall."""
    is_self_referred = array_contains("under", SELF_REFERRALS_CATEGORY)
    # Every patient is also counted under a null category, which gives the group's total.
    categories = explode(array_append("sources", lit(None).cast("string")))
    total = F.max(when(col("category").isNull(), col("patients")))
    return (
        _explode_levels(categorized.where(is_self_referred))
        .withColumn("category", categories)
        .groupBy(*_GROUP_KEY, "category")
        .agg(F.sum("patients").alias("patients"))
        .withColumn("self_referrals", total.over(Window.partitionBy(*_GROUP_KEY)))
        .where(col("category").isNotNull())
        .withColumn("share", ratio("patients", "self_referrals"))
    )


def compute_self_referral_shares(
    categorized: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly online share of self-referrals and self-referral share of all patients.

    `passed` is true if the per-source counts reconcile with the self-referral total, within tolerance.
    """
    discrepancy = F.abs(col("self_referrals") - col("with_source"))
    return (
        _explode_levels(categorized)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("patients").alias("total_patients"),
            _sum_patients_where(array_contains("under", SELF_REFERRALS_CATEGORY)).alias(
                "self_referrals"
            ),
            _sum_patients_where(array_contains("under", ONLINE_CATEGORY)).alias(
                "online_patients"
            ),
            _sum_patients_where(size("sources") > 0).alias("with_source"),
        )
        .withColumns(
            {
                "online_pct_of_self_referrals": ratio(
                    "online_patients", "self_referrals"
                ),
                "self_referrals_pct_of_total": ratio(
                    "self_referrals", "total_patients"
                ),
                "share_sum": ratio("with_source", "self_referrals"),
                "passed": ~exceeds_share(
                    discrepancy, "self_referrals", settings.share_tolerance
                ),
            }
        )
        .drop("with_source")
    )


def _get_parent_links(edges: DataFrame) -> DataFrame:
    return edges.groupBy("category").agg(F.max("parent").alias("next"))


def _find_ancestors_by_map(parents: DataFrame) -> DataFrame:
    """Find each node's ancestors by traversing a single child-to-parent map."""
    parent_map = parents.selectExpr(
        "map_from_entries(collect_list(struct(*))) AS parent"
    )
    step_expr = "array_union(path, array_compact(array(parent[element_at(path, -1)])))"
    return (
        parent_map.selectExpr("parent", "explode(map_keys(parent)) AS node")
        .withColumn("under", expr("cast(array(node) AS array<string>)"))
        .withColumn(
            "under",
            expr(f"aggregate(map_keys(parent), under, (path, _) -> {step_expr})"),
        )
        .withColumn(
            "sources",
            expr(f"filter(under, name -> parent[name] = '{SELF_REFERRALS_CATEGORY}')"),
        )
        .drop("parent")
    )


def _find_ancestors_by_pointer_jumping(parents: DataFrame) -> DataFrame:
    """Find ancestors by chaining the previous pass's paths, which takes O(log depth) passes."""
    initial_path = array("category")
    is_source = col("next") == SELF_REFERRALS_CATEGORY
    paths = parents.select(
        col("category").alias("node"),
        initial_path.alias("under"),
        when(is_source, initial_path).otherwise(array()).alias("sources"),
        "next",
    )
    while True:
        paths = materialize(_extend_paths(paths))
        if paths.where(isnotnull("next")).isEmpty():
            return paths.drop("next")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each ancestor path. `next` becomes null at a root or when a cycle is detected."""
    hops = paths.selectExpr("node", "struct(under, sources, next) AS hop0")
    hop_names = [f"hop{i}" for i in range(_HOPS_PER_PASS)]
    joined, ancestor_exprs = hops, ["hop0.under"]
    for prev_hop, hop in pairwise(hop_names):
        ancestor_paths = hops.toDF(f"{hop}_node", hop)
        joined = joined.join(
            ancestor_paths, expr(f"{prev_hop}.next <=> {hop}_node"), "left"
        )
        # A parent missing from the taxonomy is appended as the final element of the path.
        ancestor_exprs.append(f"coalesce({hop}.under, array({prev_hop}.next))")
    source_exprs = [f"{hop}.sources" for hop in hop_names]
    return joined.selectExpr(
        "node",
        f"array_distinct(array_compact(concat({', '.join(ancestor_exprs)}))) AS under",
        f"array_distinct(flatten(array_compact(array({', '.join(source_exprs)})))) AS sources",
        f"{hop_names[-1]}.next",
    ).withColumn("next", when(~array_contains("under", col("next")), col("next")))


def _explode_levels(categorized: DataFrame) -> DataFrame:
    levels = array(
        struct(lit("overview").alias("level"), lit(ALL).alias("market")),
        struct(lit("market").alias("level"), col("market")),
    )
    return categorized.select(
        "tenant_id", "month", "patients", "under", "sources", inline(levels)
    )


def _sum_patients_where(condition: Column) -> Column:
    return or_zero(F.sum(when(condition, col("patients"))))
