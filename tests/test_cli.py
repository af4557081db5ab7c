"""Test that the CLI runs jobs and predefined queries. Payloads are synthetic."""

from datetime import date

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import (
    SHOP,
    SampleDataset,
    delivery,
    gateway_event,
    make_order_payload,
)
from tillbook.cli import main


def test_job_accepts_separate_input_table_and_checkpoint_dirs(spark, sample, tmp_path):
    landing = SampleDataset(spark, tmp_path / "landing")
    landing.land("webhook_inbox", [delivery("orders/create", make_order_payload(1))])
    dir_args = ["--data", sample.path, "--tables", str(tmp_path / "kept")]
    main(
        [
            *dir_args,
            "webhooks",
            "storefront",
            "--input",
            landing.path,
            "--checkpoints",
            str(tmp_path / "marks"),
        ],
        spark,
    )
    main([*dir_args, "compact", "orders"], spark)
    date_range_args = ["--first", "2024-04-09", "--last", "2024-04-10"]
    main(
        [
            *dir_args,
            "--output",
            str(tmp_path / "out"),
            "dashboard",
            "--store",
            "gone",
            "--saved",
            SHOP,
            *date_range_args,
        ],
        spark,
    )

    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "business_date", "sales_minor"
    ) == [
        (date(2024, 4, 9), 0),
        (date(2024, 4, 10), 10_000),
    ]
    assert (tmp_path / "marks").is_dir() and not sample.tables.exists()


def test_query_parses_typed_parameters_and_rejects_unknown_ones(spark, sample, capsys):
    sample.land("gateway_events", [gateway_event("p")])
    main(["--data", sample.path, "query", "unsettled_aging", "as_of=2024-04-11"], spark)
    assert "under_3d" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="It takes: as_of"):
        main(["--data", sample.path, "query", "unsettled_aging", "when=now"], spark)


def test_missing_input_dir_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["--data", str(tmp_path / "nowhere"), "query", "finance_trend"], spark)
