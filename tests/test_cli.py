from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import collect_rows
from tillhouse.cli import build_parser, find_jobs, main


def test_jobs_are_discovered_and_have_docstrings():
    jobs = find_jobs()
    assert {"ingest_shop_orders", "build_warehouse", "dedup_payments"} <= set(jobs)
    assert all(job.__doc__ for job in jobs.values())
    assert "know_your_customer" in build_parser().format_help()


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []


def test_option_types_are_inferred_from_job_signature():
    parse = build_parser().parse_args
    time_args = ["--run", "2025-03-01T05:00", "--load-at", "2025-03-01T06:05"]
    assert parse(["ingest_shop_orders", "data", *time_args]).run == datetime(
        2025, 3, 1, 5
    )
    assert parse(
        ["customer_feature_table", "data", "--cutoffs", "2025-03-01"]
    ).cutoffs == [date(2025, 3, 1)]
    assert parse(["sample_customers", "data", "--draws", "7"]).draws == 7
    assert parse(["sample_customers", "data"]).draws == 200
    with pytest.raises(SystemExit):
        parse(["ingest_shop_order_export", "exports"])


def test_date_and_datetime_options_are_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["source_freshness", "data"])


def test_runs_job_and_writes_output(spark, feeds, tmp_path):
    data_dir = feeds(master_customers=[{"customer_id": "c1"}])
    main(
        [
            "sample_customers",
            data_dir,
            "--draws",
            "2",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")), "draw_no", "customer_id"
    ) == [(1, "c1"), (2, "c1")]


def test_job_error_exits_with_message(feeds):
    with pytest.raises(SystemExit, match="no rows to draw from"):
        main(["sample_customers", feeds()])
