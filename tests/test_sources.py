"""Tests for parsing raw API responses and sheets. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

from leadledger import Tables
from leadledger.sources import sheets
from leadledger.sources.landed import with_landed_files
from leadledger.sources.schemas import AD_COLUMNS, TRAFFIC_COLUMNS
from leadledger.sources.traffic_reports import flatten_pages, summarize_pull_health
from tests.builders import SUMMARY_HEADER, batch, make_df, page, result, sheet
from tests.compare import (
    assert_rows_equal,
    measured_stages,
    physical_plan,
    collect_sorted,
)


def test_values_map_to_headers_and_last_header_takes_precedence(spark):
    report = page(
        1,
        [
            ["Bend", "20260301", "1", "2.9", "3"],
            [None, "x", "1", "NaN"],
            ["Bend", "", 1, 2, 3, 4],
        ],
        dimensions=["city", "date"],
        metrics=["totalUsers", "sessions", "activeUsers"],
    )
    traffic_df = flatten_pages(make_df(spark, "traffic_pages", [report, report]))
    assert collect_sorted(
        traffic_df, "row_no", "city", "date", "sessions", "users", "event_count"
    ) == [
        (1, "Bend", date(2026, 3, 1), 2, 3, 0),
        (2, "", None, 0, 0, 0),
        (3, "Bend", None, 2, 3, 0),
    ]


def test_failed_pages_are_skipped_and_counted(spark):
    rows = [["20260301", "Direct", "Bend", "1", "1"]]
    data_loss_metadata = {"dataLossFromOtherRow": True}
    truncated_page = page(3, rows)
    truncated_page["body"] = truncated_page["body"][:-1]
    error_page = page(2, rows, metadata=data_loss_metadata, http_status=500)
    pages_df = make_df(
        spark,
        "traffic_pages",
        [page(1, rows, metadata=data_loss_metadata), error_page, truncated_page],
    )
    assert collect_sorted(flatten_pages(pages_df), "page_id") == [(1,)]
    count_columns = ("pages", "failed_pages", "flagged_pages", "report_rows")
    assert collect_sorted(summarize_pull_health(pages_df), *count_columns) == [
        (3, 2, 1, 1)
    ]


def test_response_body_is_parsed_once_despite_downstream_filters(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/traffic_pages.parquet")
    plan = physical_plan(
        flatten_pages(pages_df).where("date is not null and sessions > 0")
    )
    fallback_step, typed_step = (
        step for step in plan.splitlines() if "from_json" in step
    )
    assert (
        typed_step.count("from_json") == 1
        and "_corrupt_record" in fallback_step.partition("from_json")[0]
    )


def test_sheets_are_read_by_header_name(spark):
    content = (
        '\r\nnote,"market",total_leads,year,month,new_patients_online,paid_conversions,'
        "organic_conversions,year\r\n"
        '"a, ""b""", Maine ,"1,050",2026,3.0,7,1,2,1999,surplus\r\n'
        "\r\n"
        "short,Idaho\r\n"
    )
    parsed_df = sheets.parse_sheet_files(
        make_df(spark, "sheet_files", [sheet(1, content)])
    )
    summary_df = sheets.parse_summary_rows(parsed_df)
    columns = (
        "line_no",
        "year",
        "month",
        "market",
        "new_patients_online",
        "total_leads",
    )
    assert collect_sorted(summary_df, *columns) == [
        (1, 2026, 3, "maine", 7, None),
        (2, None, None, "idaho", None, None),
    ]


def test_tab_values_are_cast_and_empty_tab_keeps_its_columns(spark):
    files = [
        sheet(1, ",".join(AD_COLUMNS) + "\n 2026-03-01 ,A ,3.9,x,1.5,NaN", "ads"),
        sheet(2, ",".join(TRAFFIC_COLUMNS), "traffic_main"),
        sheet(3, SUMMARY_HEADER.replace("year", "Year") + "\n2026"),
    ]
    tabs_df = sheets.validate_staged_tabs(make_df(spark, "sheet_files", files))
    assert collect_sorted(tabs_df, "tab", "status") == [
        ("ads", "ok"),
        ("summary", "missing_columns"),
        ("traffic_main", "empty"),
        ("traffic_secondary", "missing_tab"),
    ]
    ads_df = sheets.parse_ads_tabs(tabs_df)
    assert collect_sorted(ads_df, *AD_COLUMNS) == [
        (date(2026, 3, 1), "A ", 3, 0, 1.5, 0)
    ]
    assert collect_sorted(sheets.parse_traffic_tabs(tabs_df), *TRAFFIC_COLUMNS) == []


def test_large_landed_tab_is_split_across_tasks_without_changing_rows(
    spark, tmp_path, monkeypatch
):
    header = ",".join(reversed(TRAFFIC_COLUMNS))
    lines = [
        f'{n},0.5,1,{n % 7},"a, ""b""",é,Bend,Direct,2026-03-0{n % 9}'
        for n in range(3000)
    ]
    lines[100:100] = [header, "", " ", "short", "\r"]
    contents = {
        "traffic_main": "\r\n" * 9000 + "\r\n".join([header, *lines]),
        "traffic_secondary": header,
        "ads": "\n\r\n",
    }
    for tab, content in contents.items():
        (tmp_path / f"sheets/tenant_id=1/tab={tab}").mkdir(parents=True)
        (tmp_path / f"sheets/tenant_id=1/tab={tab}/upload.csv").write_bytes(
            content.encode()
        )
    unsplit_files = [
        sheet(n, content, tab) for n, (tab, content) in enumerate(contents.items())
    ]
    expected_df = sheets.validate_staged_tabs(
        make_df(spark, "sheet_files", unsplit_files)
    )

    monkeypatch.setattr(sheets, "PART_LINES", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    landed_df = with_landed_files(Tables(session), str(tmp_path))["sheet_files"]
    with measured_stages(spark) as stages:
        assert max(len(part.content) for part in landed_df.collect()) < 12_000
    assert max(stage.numTasks() for stage in stages if stage.inputRecords()) > 8
    for files_df in (landed_df, make_df(session, "sheet_files", unsplit_files)):
        tabs_df = sheets.validate_staged_tabs(files_df)
        assert_rows_equal(
            *(df.select("tab", "status").distinct() for df in (tabs_df, expected_df))
        )
        assert_rows_equal(
            *(
                sheets.parse_traffic_tabs(df).drop("file_id")
                for df in (tabs_df, expected_df)
            )
        )
        partition_ids_df = sheets.parse_traffic_tabs(tabs_df).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 1
