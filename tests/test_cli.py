from datetime import date

import pytest

from counthouse import Sources
from counthouse.cli import main
from counthouse.plans.feed.monitoring import find_rejected_messages
from counthouse.plans.lending.indicator import BorrowerIndicator
from counthouse.plans.profitability.fact import ProfitabilityFact
from counthouse.streaming.quarantine import Quarantine
from tests.builders import collect_sorted_rows

APRIL = date(2025, 4, 30)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("vintage_curves") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_query_applies_date_option_or_rejects_it_if_unsupported(
    spark, tmp_path, awkward_bank
):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "margin_sequence",
            "--sources",
            awkward_bank,
            "--date",
            str(APRIL),
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path).select("dt_referencia").distinct()
    ) == [(APRIL,)]
    with pytest.raises(SystemExit, match="takes no date"):
        main(
            ["query", "vintage_curves", "--sources", awkward_bank, "--date", str(APRIL)]
        )


def test_maintenance_commands_succeed_on_empty_store(spark, tmp_path):
    for command in (
        "load-raw",
        "unloaded",
        "compact",
        "warehouse",
        "summary",
        "check-marts",
        "unused",
    ):
        assert main([command, "--store", str(tmp_path)]) == 0


def test_monthly_jobs_load_partition_for_given_date(spark, tmp_path, awkward_bank):
    for job in ("indicator", "profitability"):
        main(
            [
                job,
                "--sources",
                awkward_bank,
                "--store",
                str(tmp_path),
                "--date",
                str(APRIL),
            ]
        )
    assert BorrowerIndicator(spark, tmp_path / "indicator").detail.partitions() == {
        (str(APRIL),)
    }
    assert ProfitabilityFact(spark, tmp_path / "profitability").table.partitions() == {
        (str(APRIL),)
    }


def test_stream_restart_writes_no_duplicates(spark, tmp_path, awkward_bank):
    for _ in range(2):
        main(
            [
                "stream",
                "quarantine",
                "--sources",
                awkward_bank,
                "--store",
                str(tmp_path),
            ]
        )
    quarantined_df = Quarantine(spark, tmp_path / "streams" / "quarantine").result()
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        find_rejected_messages(Sources(spark, awkward_bank).messages())
    )
