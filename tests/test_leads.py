"""Tests for lead-level operators against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from leadledger.operators.contacts import compute_reactivation_engagement
from leadledger.operators.identity import resolve_identity_groups
from leadledger.operators.ordering import as_of_join
from leadledger.operators.quantiles import exact_quantiles
from leadledger.operators.referrals import ROOT_CATEGORY, build_lineages
from leadledger.plans.patients.queries import lead_identity_groups
from tests.awkward import REFERRAL_TREE_ROWS
from tests.builders import at_hour, make_df, intake, lead, mail_send, read_rows
from tests.compare import assert_rows_equal, collect_sorted


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(spark, forward):
    rng = Random(5)

    def generate_rows() -> list[tuple]:
        keys = ["busy"] * 5 + ["a", "b", None]
        times = [at_hour(rng.randrange(-40, 160) / 4) for _ in range(90)]
        return [(n, rng.choice(keys), time) for n, time in enumerate(times)]

    def find_nearest(key, time):
        sign = 1 if forward else -1
        gaps = [
            (sign * (ts - time).total_seconds(), -n)
            for n, k, ts in events
            if key and k == key
        ]
        return (
            -min(candidates)[1]
            if (candidates := [gap for gap in gaps if gap[0] >= 0])
            else None
        )

    probes, events = generate_rows(), generate_rows()
    left_df, right_df = (
        make_df(spark, "n int, key string, time timestamp", r) for r in (probes, events)
    )
    joined_df = as_of_join(
        left_df, right_df, ["key"], "time", "time", col("n"), forward
    )
    assert collect_sorted(joined_df, "n", "match") == [
        (n, find_nearest(key, time)) for n, key, time in probes
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = Random(6)
    groups = {
        "one": [3.0],
        "ties": [0.0] * 7 + [5.0] * 4,
        "dense": [1 + rng.random() / 1e6 for _ in range(200)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 9) for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "p65": 0.65, "greatest": 1.0}
    quantiles_df = exact_quantiles(
        make_df(spark, "name string, x double", rows), ["name"], "x", probabilities
    )
    expected = [
        (name, *np.quantile(v, list(probabilities.values())))
        for name, v in groups.items()
    ]
    assert_rows_equal(quantiles_df, expected)


@pytest.mark.parametrize("branches", [0, 80_000])
def test_lineages_handle_arbitrary_depth_and_cycles(spark, branches):
    parents = (
        dict(REFERRAL_TREE_ROWS)
        | {f"deep{n + 1}": f"deep{n}" for n in range(50)}
        | {"deep0": "map"}
    )
    parents |= {f"ring{n}": f"ring{(n + 1) % 19}" for n in range(19)}
    parents |= {f"b{n}": f"b{n // 2}" for n in range(1, branches)}
    parents[ROOT_CATEGORY] = "phone"

    def get_lineage(node: str) -> list[str]:
        path = [node]
        while (parent := parents.get(path[-1])) not in (None, *path):
            path.append(parent)
        return path

    expected = [
        (
            node,
            get_lineage(node),
            [n for n in get_lineage(node) if parents.get(n) == "self_referrals"],
        )
        for node in parents
    ]
    assert_rows_equal(
        build_lineages(make_df(spark, "referral_tree", parents.items())), expected
    )


def reference_identity_groups(leads: list[dict]) -> list[tuple]:
    """Compute identity groups as connected components, using breadth-first search."""
    leads_by_id = {row["lead_id"]: row for row in leads}
    keys_by_lead = defaultdict(list)
    leads_by_key = defaultdict(set)
    for lead_id, row in leads_by_id.items():
        for column in filter(row.get, ("email_key", "phone_key")):
            keys_by_lead[lead_id].append((row["tenant_id"], column, row[column]))
            leads_by_key[keys_by_lead[lead_id][-1]].add(lead_id)

    rows, unvisited = [], set(leads_by_id)
    while unvisited:
        group, frontier = set(), {min(unvisited)}
        while frontier:
            group |= frontier
            keys = {key for member in frontier for key in keys_by_lead[member]}
            frontier = {n for key in keys for n in leads_by_key[key]} - group
        unvisited -= group
        first_seen = min(leads_by_id[n]["captured_at"] for n in group)
        rows += [
            (n, leads_by_id[n]["tenant_id"], min(group), len(group), first_seen)
            for n in group
        ]
    return rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_groups_match_bfs_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_identity_groups(read_rows(data_dir, "lead_captures"))
    assert_rows_equal(lead_identity_groups(spark, data_dir), expected)


def test_identity_graph_is_contracted_when_tenant_exceeds_task_edge_limit(spark):
    chain = [
        {"email_key": f"k{n // 2}", "phone_key": f"k{(n + 1) // 2}"} for n in range(300)
    ]
    shared_phone = [{"email_key": f"desk{n}", "phone_key": "desk"} for n in range(150)]
    singletons = [{"email_key": f"own{n}", "phone_key": f"own{n}"} for n in range(30)]
    other_tenant = [{**keys, "tenant_id": 2} for keys in chain[:9]]
    keys = [
        *chain,
        *shared_phone,
        *singletons,
        *other_tenant,
        {"email_key": "desk"},
        {"phone_key": ""},
    ]
    leads = [
        lead(n, n % 7, **row) for n, row in enumerate(Random(7).sample(keys, len(keys)))
    ]
    groups_df = resolve_identity_groups(
        make_df(spark, "lead_captures", leads * 2), max_edges_per_task=40
    )
    assert_rows_equal(groups_df, reference_identity_groups(leads))


def test_reactivation_counts_only_lapsed_patients_and_returns_within_window(spark):
    day = 24
    visit_hours = {
        "returns": [0, 156 * day],
        "returns too late": [0, 150 * day + 1],
        "just too recent": [1],
        "came again since": [-200 * day, 30 * day],
        "lead": [100 * day],
    }
    visits = [
        (address, hour) for address, hours in visit_hours.items() for hour in hours
    ]
    intakes = [intake(intake_id, hour) for intake_id, (_, hour) in enumerate(visits)]
    contacts = [
        (intake_id, 1, address) for intake_id, (address, _) in enumerate(visits)
    ]
    sends = [
        mail_send(n, 90 * day, address, opened=89 * day)
        for n, address in enumerate(visit_hours)
    ]
    sends.append(mail_send(9, 96 * day, "returns", " Winter", clicked=96 * day))
    tables = {
        "mail_sends": sends,
        "intake_contacts": contacts,
        "patient_intakes": intakes,
    }
    report_df = compute_reactivation_engagement(
        *[make_df(spark, name, tables[name] * 2) for name in tables]
    )
    assert collect_sorted(report_df) == [
        (1, "recall", 5, 2, 0, 0, 0),
        (1, "winter", 1, 1, 0, 1, 1),
    ]
