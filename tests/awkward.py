"""Generators for small input tables consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted JSON and CSV.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from leadledger.sources.sheets import TAB_COLUMNS
from tests import builders as build
from tests.builders import NOW

NAN, INFINITY = float("nan"), float("inf")

# Tenants 1 and 2 have usable rows; 3 and 4 have every data quality issue; 5 has no rows; 9 has no settings.
CLEAN_TENANT_IDS = (1, 2)
TENANT_IDS = (1, 1, 2, 3, 4, 9)

CITIES = (
    "Portland",
    "PORTLAND ",
    "Salem",
    "Bangor",
    "Orono",
    "Émile",
    "E\N{COMBINING ACUTE ACCENT}mile",
    "a.b c",
    "axb",
    "Duluth",
    "東京or",
    "\N{MATHEMATICAL BOLD SMALL A}or",
    "or 7",
    "(not set)",
    "",
    None,
)
CHANNEL_GROUPS = (
    "Paid Search",
    "Cross-network",
    "Organic Search",
    "Organic Search",
    "Direct",
    "Referral",
    "Email",
    "paid search",
    None,
)
CAMPAIGNS = (
    "OR - Brand",
    "or - Non-Brand",
    'ME nonbrand, "new"',
    "Bangor NON BRAND ",
    "US - Unsited",
    "",
    None,
)
NUMERIC_CELLS = (
    "7",
    "12",
    "30",
    " 07\t",
    "7.",
    ".5",
    "1e1",
    "+2.75",
    "\N{NO-BREAK SPACE}4",
    "NaN",
    "$5",
    "1,050",
    "5d",
    "1e15",
    "",
    None,
)
MARKET_CELLS = ("oregon", " Oregon", "MAINE\t", "maine", "a|b/..", "nowhere", "", None)
RUN_TIMES = (
    "2026-06-08T11:00:00.000Z",
    " 2026-06-07T00:00:00 ",
    "2026-06-06T23:59:59.999999Z",
    "2026-06-06T19:30:00-05:30",
    "2026-06-09T23:00:00+20:00",
    "2026-06-31T11:00:00Z",
    "2026-06-08 11:00:00",
    "2026-06-08T24:00:00",
    "",
    None,
)
STATUSES = (
    "success",
    " success\t",
    "Success",
    "running",
    "error: timeout",
    "skipped_x",
    None,
)
REFERRAL_TREE_ROWS = (
    ("self_referrals", "total_new_patients"),
    ("online", "self_referrals"),
    ("phone", "self_referrals"),
    ("search", "online"),
    ("map", "search"),
    ("orphan", "unlisted"),
    ("ping", "pong"),
    ("pong", "ping"),
    ("own", "own"),
    ("into_loop", "ping"),
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "tenants": [
            build.tenant(1, secondary_market="a|b/..", account_filter="^Main|ics$"),
            build.tenant(
                2, fee=0, trend_window=2, account_filter="", tenant_name="<b>&Co"
            ),
            build.tenant(3, fee=-100, trend_window=0),
            build.tenant(4, trend_window=-3, secondary_market="unclassified"),
            build.tenant(5, secondary_market="maine"),
        ],
        "markets": _markets(),
        "web_traffic": _with_duplicates(rng, [_random_visit(rng) for _ in range(2400)]),
        "ad_spend": _with_duplicates(rng, [_random_ad(rng) for _ in range(900)]),
        "monthly_outcomes": [
            row for tenant_id in (1, 3, 4, 9) for row in _random_summary(rng, tenant_id)
        ],
        "sheet_files": [_random_sheet(rng, i) for i in range(70)],
        "traffic_pages": _with_duplicates(
            rng, [_random_page(rng, i) for i in range(60)]
        ),
        "campaign_batches": _with_duplicates(
            rng, [_random_batch(rng, i) for i in range(30)]
        ),
        "control_log": _random_control_log(rng),
        "lead_captures": _with_duplicates(
            rng, [_random_lead(rng, i) for i in range(500)]
        ),
        "patient_intakes": _with_duplicates(
            rng, [_random_intake(rng, i) for i in range(300)]
        ),
        "referral_tree": list(REFERRAL_TREE_ROWS),
        "intake_contacts": _with_duplicates(
            rng, [_random_contact(rng) for _ in range(900)]
        ),
        "mail_sends": _with_duplicates(
            rng, [_random_mail_send(rng, i) for i in range(600)]
        ),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _markets() -> list[dict]:
    tokens = {
        "minnesota": ["Duluth"],
        "oregon": ["OR", "Salem", "", None],
        "maine": ["ME", "Bangor", "émile", "a.b"],
        "idaho": None,
        "utah": [],
    }
    rows = [
        row
        for tenant_id in (1, 2, 3, 9)
        for row in build.markets(tenant_id, ["minnesota"], **tokens)
    ]
    return [*rows, {**rows[0], "priority": 99, "status": "live"}]


def _random_date(rng: Random) -> date:
    return NOW.date() - timedelta(days=rng.randint(-2, rng.choice([70, 190])))


def _random_loaded_at(rng: Random) -> datetime:
    return NOW - timedelta(weeks=rng.randint(0, 3), seconds=rng.choice([1, 1, 0]))


def _random_visit(rng: Random) -> dict:
    tenant_id = rng.choice(TENANT_IDS)
    return build.visit(
        (
            None
            if tenant_id not in CLEAN_TENANT_IDS and rng.random() < 0.05
            else _random_date(rng)
        ),
        rng.choice([*CITIES, f"Zed {rng.randint(1, 15)}"]),
        rng.choice(CHANNEL_GROUPS),
        rng.choice([None, 0, 3, 20, 51, -2]),
        rng.choice([None, NAN, INFINITY, 0.0, 0.0, 0.25, 1.0, 2.0, 7.5, -1.0]),
        tenant_id=tenant_id,
        property=rng.choice(["main", "main", "main", "secondary", "ads"]),
        source=rng.choice(
            ["seek", "seek", "Seek", f"site{rng.randint(1, 99)}", "", None]
        ),
        loaded_at=_random_loaded_at(rng),
    )


def _random_ad(rng: Random) -> dict:
    tenant_id = rng.choice(TENANT_IDS)
    return build.ad(
        None if rng.random() < 0.05 else _random_date(rng),
        rng.choice(CAMPAIGNS),
        rng.choice(
            [
                None,
                0,
                "10.005",
                "99.999999",
                250,
                0 if tenant_id in CLEAN_TENANT_IDS else -40,
            ]
        ),
        rng.choice([None, 0, 7, 30]),
        tenant_id=tenant_id,
        impressions=rng.choice([None, 500]),
        conversions=rng.choice(
            [None, NAN, -INFINITY, 0.0, 1.5, 0 if tenant_id in CLEAN_TENANT_IDS else -1]
        ),
        loaded_at=_random_loaded_at(rng),
    )


def _random_summary_line(rng: Random) -> list:
    return [
        rng.choice(
            ["2026", "2026", "2026", " 2026.0", "2.026e3", "2025", "26", "2026.5", None]
        ),
        rng.choice(["2", "3", "4", "04", "5", "5", "5.0", "12", "13", "0", "May"]),
        rng.choice(MARKET_CELLS),
        rng.choice(NUMERIC_CELLS),
        rng.choice([*NUMERIC_CELLS, "900", "1000.5", "801.5"]),
        *rng.choices([*NUMERIC_CELLS, "-3"], k=2),
    ]


def _random_summary(rng: Random, tenant_id: int) -> list[dict]:
    lines = [_random_summary_line(rng) for _ in range(45)]
    return build.summary(
        *lines, (2026, 5, "maine", -99 if tenant_id == 3 else 0), tenant_id=tenant_id
    )


def _random_sheet(rng: Random, file_id: int) -> dict:
    tab = rng.choice([*TAB_COLUMNS, "summary", "summary", "traffic_old", "notes"])
    tenant_id = rng.choice(TENANT_IDS)
    columns = list(TAB_COLUMNS.get(tab, ("date", "city")))

    def random_row() -> dict:
        if tab == "summary":
            return dict(zip(columns, _random_summary_line(rng)))
        day = rng.choice(["2026-05-04", " 2026-05-05\t", "2026-02-30", "2026-5-6", ""])
        text_cells = {
            "date": day,
            "city": rng.choice(CITIES),
            "campaign_name": CAMPAIGNS[2],
        }
        return {
            name: text_cells.get(name, rng.choice(NUMERIC_CELLS)) for name in columns
        }

    header = rng.sample([*columns, "note"], len(columns) + 1)
    if tenant_id not in CLEAN_TENANT_IDS:
        header = rng.choice(
            [header, header, header[2:], [f" {name}" for name in header]]
        )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writerows([[], [*header, header[0]]])
    for values in (random_row() for _ in range(rng.choice([0, 12, 12, 25]))):
        cells = [*(values.get(name) for name in header), "repeated", "surplus"]
        writer.writerow(cells[: rng.choice([3, 99, 99, 99])])
    is_content_missing = tenant_id not in CLEAN_TENANT_IDS and rng.random() < 0.3
    content = rng.choice(["", None]) if is_content_missing else buffer.getvalue()
    uploaded_at = NOW - timedelta(days=rng.randint(0, 3))
    return build.sheet(
        file_id, content, tab, tenant_id=tenant_id, uploaded_at=uploaded_at
    )


def _maybe_corrupt(rng: Random, response: dict) -> dict:
    body = response["body"]
    corrupt_bodies = [
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        f"[{body}]",
        "null",
        "{}",
        "",
        None,
    ]
    should_corrupt = (
        response["tenant_id"] not in CLEAN_TENANT_IDS and rng.random() < 0.25
    )
    return (
        response | {"body": rng.choice(corrupt_bodies)} if should_corrupt else response
    )


def _random_fetched_at(rng: Random) -> datetime:
    return NOW - timedelta(days=rng.choice([0, 0, 0, 7]), minutes=1)


def _random_page(rng: Random, page_id: int) -> dict:
    def random_row() -> list:
        day = rng.choice(
            [f"{_random_date(rng):%Y%m%d}"] * 20 + ["20260230", "2026031", "", None]
        )
        event = rng.choice(["lead_event", "lead_event", "Lead_Event", "page_view"])
        cells = [day, rng.choice(CHANNEL_GROUPS), rng.choice(CITIES), event]
        return (cells + rng.choices([*NUMERIC_CELLS, "-3.9"], k=5))[
            : rng.choice([2, 6, 9, 9, 9])
        ]

    tenant_id = rng.choice(TENANT_IDS)
    response = build.page(
        page_id,
        [random_row() for _ in range(rng.choice([0, 40, 60]))],
        [
            "date",
            "sessionDefaultChannelGroup",
            "city",
            rng.choice(["eventName", "city", "x"]),
        ],
        rng.sample(
            ["sessions", "totalUsers", "activeUsers", "keyEvents", "conversions"], 4
        ),
        metadata=rng.choice([{}, {"dataLossFromOtherRow": True}, None]),
        tenant_id=tenant_id,
        property=rng.choice(["main", "main", "secondary"]),
        fetched_at=_random_fetched_at(rng),
        http_status=(
            200
            if tenant_id in CLEAN_TENANT_IDS
            else rng.choice([200] * 12 + [429, None])
        ),
    )
    return _maybe_corrupt(rng, response)


def _random_batch(rng: Random, batch_id: int) -> dict:
    def random_result() -> dict | None:
        full_result = build.result(
            rng.choice(
                [str(_random_date(rng))] * 9 + ["2026-02-30", " 2026-05-05", None]
            ),
            rng.choice(CAMPAIGNS),
            rng.choice(["12345678", "1.9", "2.5e7", "x", None]),
            rng.choice(["ENABLED", "PAUSED", "REMOVED", "removed", None]),
            rng.choice(["Main 1", "Clinics", "main", None]),
            clicks=rng.choice(NUMERIC_CELLS),
            conversions=rng.choice(NUMERIC_CELLS),
        )
        return rng.choice([full_result] * 12 + [{}, None])

    results = [random_result() for _ in range(rng.choice([0, 30, 30]))]
    tenant_id = rng.choice(TENANT_IDS)
    fetched_at = _random_fetched_at(rng)
    return _maybe_corrupt(
        rng, build.batch(batch_id, results, tenant_id=tenant_id, fetched_at=fetched_at)
    )


def _random_control_log(rng: Random) -> list[dict]:
    flag_values = ("true", "TRUE", "TRUE", "true ", "no", None)
    values_by_field = {
        "auto_run_enabled": flag_values,
        "manual_files_ready": flag_values,
        "": flag_values,
        None: flag_values,
    }
    for producer in ("apps_script", "ads_script", "python", "Python"):
        values_by_field |= {
            f"{producer}_status": STATUSES,
            f"last_{producer}_run_at": RUN_TIMES,
        }
    entries = [
        {
            "entry_id": entry_id,
            "tenant_id": rng.choice(TENANT_IDS),
            "written_at": NOW - timedelta(days=rng.randint(1, 6)),
            "field": field,
            "value": rng.choice(values_by_field[field]),
        }
        for entry_id, field in enumerate(rng.choices(list(values_by_field), k=400))
    ]
    ready_fields = {
        "auto_run_enabled": "TRUE",
        "manual_files_ready": "True",
        "apps_script_status": "success",
        "last_apps_script_run_at": RUN_TIMES[0],
    }
    return entries + [
        entry
        for tenant_id in (1, 2, 3)
        for entry in build.log_entries(tenant_id, **ready_fields)
    ]


def _random_key(rng: Random, cardinality: int) -> str | None:
    """Return one of `cardinality` regular keys, a null or empty key, or a hot key that creates skew."""
    return rng.choice([f"k{rng.randrange(cardinality)}"] * 5 + ["shared", "", None])


def _random_hour(rng: Random) -> float:
    return rng.randrange(0, 3700, 100) + rng.choice([0, 0, 0.5, 20, 43.999])


def _random_lead(rng: Random, lead_id: int) -> dict:
    hour = _random_hour(rng)
    hours_to_qualify = rng.choice([None, -1, 0, 2, 2, 2.001, rng.uniform(0, 300)])
    return build.lead(
        lead_id,
        hour,
        tenant_id=rng.choice(TENANT_IDS),
        event_name=rng.choice(["form_submit", "phone_call", None]),
        click_id=_random_key(rng, 25),
        email_key=_random_key(rng, 60),
        phone_key=_random_key(rng, 200),
        channel_group=rng.choice(CHANNEL_GROUPS),
        utm_source=rng.choice(["recall", " Recall", "seek", " ", None]),
        utm_medium=rng.choice(["EMAIL ", "cpc", "", None]),
        campaign_name=rng.choice([*CAMPAIGNS, "line\r\nbreak"]),
        pages_viewed=rng.choice([None, -1, 1, 9]),
        qualified_at=(
            None if hours_to_qualify is None else build.at_hour(hour + hours_to_qualify)
        ),
    )


def _random_intake(rng: Random, intake_id: int) -> dict:
    categories = [
        *(category for category, _ in REFERRAL_TREE_ROWS),
        " Online",
        "unlisted",
        "radio",
        "",
        None,
    ]
    return build.intake(
        intake_id,
        _random_hour(rng),
        tenant_id=rng.choice(TENANT_IDS),
        market=rng.choice(MARKET_CELLS),
        referral_category=rng.choice(categories),
        click_id=_random_key(rng, 25),
    )


def _random_contact(rng: Random) -> tuple:
    return rng.randrange(320), rng.choice(TENANT_IDS), _random_key(rng, 20)


def _random_mail_send(rng: Random, send_id: int) -> dict:
    hour = _random_hour(rng) + rng.choice([0, 2160])
    opened, clicked = rng.choices([None, None, hour - 1, hour, hour + 5], k=2)
    sequence_name = rng.choice(["Recall", " recall", "Été", "(all)", "", None])
    tenant_id = rng.choice(TENANT_IDS)
    return build.mail_send(
        send_id,
        hour,
        _random_key(rng, 20),
        sequence_name,
        opened,
        clicked,
        tenant_id=tenant_id,
    )
