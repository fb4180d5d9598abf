"""Tests for malformed responses, quarantining and incomplete pulls. All corrupt data is synthetic."""

from __future__ import annotations

import json

from hypothesis import settings
from hypothesis import strategies as st
from leadledger.sources.traffic_reports import flatten_pages, summarize_page_health
from tests.builders import batch, make_df, page, result, summary, visit
from tests.compare import collect_sorted

VALID_ROW = {
    "dimensionValues": [{"value": "Bend"}],
    "metricValues": [{"value": "12345"}],
}
HEADERS = (
    '"dimensionHeaders": [{"name": "city"}, 7], "metricHeaders": [{"name": "sessions"}]'
)
JSON_KEYS = [
    "dimensionValues",
    "metricValues",
    "value",
    "metrics",
    "clicks",
    "campaign",
    "_seal",
]
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from(["", "x", "{", 1e300]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(JSON_KEYS), children),
    max_leaves=6,
)


def test_data_loss_is_flagged_only_for_json_boolean_true(spark):
    flag_values = [True, "yes", "true", 2, 1, [True], False, None]
    pages = [
        page(n, [["x"]], metadata={"dataLossFromOtherRow": v})
        for n, v in enumerate(flag_values)
    ]
    pages.append(page(9, body=pages[0]["body"].replace('"rows": [', '"rows": [7, ')))
    health_df = summarize_page_health(make_df(spark, "traffic_pages", pages))
    assert collect_sorted(health_df.where("flagged"), "page_id", "report_rows") == [
        (0, 1),
        (9, 2),
    ]
    assert health_df.where("failed OR report_rows = 0").isEmpty()
