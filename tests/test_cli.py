"""End-to-end tests that run jobs through the CLI."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import (
    assert_rows,
    write_record_file,
    encode_payload,
    record,
    read_table_rows,
    write_lines,
)
from tillhouse.cli import build_parser, main
from tillhouse.sources.curated import scan_curated
from tillhouse.sources.results import read_query_result


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.strip()

    return run_command


def test_ingested_records_appear_in_saved_query_result(spark, run, tmp_path):
    payloads = [{"Region": "N", "Amount": 2.5}, [{"region": "N", "sales": 1}]]
    envelopes = (
        {
            "record_id": str(index),
            "arrival_ts": "2025-12-30T12:00:00",
            "data": encode_payload(payload),
        }
        for index, payload in enumerate(payloads)
    )
    write_lines(tmp_path / "drop", "push.json", *envelopes)
    lake_args = (tmp_path / "lake", "--raw", tmp_path / "elsewhere")
    run("ingest", *lake_args, tmp_path / "drop", "--format", "json", "--once")
    assert run("replay", *lake_args) == "1"
    run("refresh", *lake_args)
    result_path = run("query", *lake_args, "--saved", "AggregateSalesByRegion")
    assert_rows(read_query_result(spark, result_path), [("N", Decimal("3.50"))])
    assert (tmp_path / "elsewhere/2025/12/30/12").is_dir()


def test_standalone_jobs_accept_explicit_paths(spark, run, tmp_path):
    raw = tmp_path / "raw"
    curated = tmp_path / "sales"
    summary = tmp_path / "summary"
    write_lines(
        raw,
        "2025/12/27/00/a",
        {"region": "N", "amount": 2, "sales": None, "category": "Toys"},
    )
    write_lines(tmp_path, "export.csv", "Region,Amount,Category", "S,3,Toys")
    run("curate", raw, curated)
    run("backfill", raw, curated, "2025-12-27")
    for _ in range(2):
        run("curate-export", tmp_path / "export.csv", curated, "--format", "csv")
    run("compact", curated)
    run("dedupe", curated)
    run("summarize", curated, summary, "--by", "category")
    assert_rows(spark.read.parquet(str(summary)), [("Toys", 5)])


def test_uploads_and_upserts_write_to_same_table(spark, run, data_dir, tmp_path):
    curated = tmp_path / "sales"
    write_lines(
        tmp_path, "uploads/feed=kiosk/a.json", {"ID": "own", "Region": "N", "Amount": 1}
    )
    assert (
        run("curate-uploads", tmp_path / "uploads", curated) == "{'kiosk': 'curated'}"
    )
    run("upsert", f"{data_dir}/raw_lines.parquet", curated)
    sources_df = scan_curated(spark, str(curated)).select("feed", "_origin").distinct()
    assert_rows(sources_df, [("kiosk", None), (None, "inserted")])


def test_validated_lines_can_be_upserted(spark, run, data_dir, tmp_path):
    table_paths = (
        f"{data_dir}/{name}.parquet" for name in ("raw_lines", "catalog_columns")
    )
    run("validate", *table_paths, tmp_path / "valid", tmp_path / "quarantine")
    run("upsert", tmp_path / "valid", tmp_path / "sales")
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/sales_rejected").select("reason").distinct()
    )
    assert_rows(reasons_df, [("no_id",)])


def test_only_old_raw_files_are_archived(run, tmp_path):
    write_lines(tmp_path, "raw/2025/12/27/00/a", {})
    archive_args = ("archive", tmp_path / "raw", tmp_path / "archive")
    assert (run(*archive_args), run(*archive_args, "--now", "2999-01-01")) == ("0", "1")


def test_merge_summary_is_idempotent(spark, run, data_dir, tmp_path):
    for _ in range(2):
        run(
            "merge-summary", f"{data_dir}/curated_sales.parquet", tmp_path, "2025-12-01"
        )
    load_dates = [
        str(row["load_date"]) for row in read_table_rows(data_dir, "curated_sales")
    ]
    merged_count_df = spark.read.parquet(str(tmp_path)).groupBy().sum("sale_count")
    assert_rows(merged_count_df, [(load_dates.count("2025-12-01"),)])


def test_monitors_share_landing_directory(spark, run, data_dir, tmp_path):
    lake = tmp_path / "lake"
    landing_dir = tmp_path / "drop"
    write_record_file(
        landing_dir, [record("r", {"region": "N", "sales": 2, "Novel": 1})]
    )
    run("watch", lake, landing_dir, "region-totals", "--once")
    run(
        "watch-keys", lake, landing_dir, f"{data_dir}/catalog_columns.parquet", "--once"
    )
    assert (
        spark.read.parquet(f"{lake}/summaries/live_region_totals").first().total_sales
        == 2
    )
    assert (
        spark.read.parquet(f"{lake}/summaries/unregistered_keys").first().column_name
        == "novel"
    )


def test_trigger_interval_defaults_to_one_minute():
    assert build_parser().parse_args(["ingest", "lake", "drop"]).interval == 60
