"""End-to-end CLI tests using the sample shop data."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.made_up import write_delivery, write_parquet
from tests.support import read_exported_documents, local_path, rows
from tillbook.cli import EXIT_REJECTED, main
from tillbook.schemas import LINE_CHANGES, PRODUCT_UPDATES


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


def test_load_update_and_query_end_to_end(run, tmp_path):
    warehouse_dir = tmp_path / "shop"
    feeds_dir = tmp_path / "feeds"
    assert "27059.98" in run(
        "first-run", warehouse_dir, write_delivery(tmp_path / "in")
    )
    assert "18020.00" in run("ask", warehouse_dir, "best-customers", "--k", 1)

    change = (1, datetime(2025, 1, 2), "insert", 104, 3, 3)
    write_parquet(feeds_dir / LINE_CHANGES.name / "0.parquet", LINE_CHANGES, [change])
    write_parquet(
        tmp_path / "sale.parquet",
        PRODUCT_UPDATES,
        [(1, None, 3, "Sofa", Decimal("8000.00"), 1)],
    )
    run("watch", warehouse_dir, "--threshold", "20000")
    run("follow", warehouse_dir, "lines", feeds_dir)
    run("apply", warehouse_dir, "--product-updates", tmp_path / "sale.parquet")
    assert "pos_orderline" in run("compact", warehouse_dir, "--keep-versions", 1)
    run("refresh", warehouse_dir)

    assert "24000.00" in run(
        "ask", warehouse_dir, "large-orders", "--threshold", "20000"
    )
    assert "24000.00" in run(
        "sql", warehouse_dir, "SELECT total_after FROM edited_orders WHERE listed"
    )
    assert "2 Ana Ruiz, 13 Ed Oz" in run(
        "sql", warehouse_dir, "SELECT customers FROM product_buyers"
    )
    assert "2 Ana Ruiz, 13 Ed Oz" in run(
        "sql", warehouse_dir, "SELECT customers FROM buyer_summary"
    )
    assert "13519.99" in run("ask", warehouse_dir, "dispatch", "--day", "2024-01-07")
    assert "current_price" in run(
        "preview", warehouse_dir, tmp_path / "in", "--escape", "\\"
    )
    assert "refresh" in run("sql", warehouse_dir, "SELECT job FROM run_log")


def test_rejected_delivery_returns_rejected_exit_code(spark, tmp_path, capsys):
    # Synthetic order that references a nonexistent customer.
    delivery_dir = write_delivery(tmp_path / "in", orders="106,99,2024-01-01,\n")
    assert (
        main(["load", str(tmp_path / "shop"), delivery_dir, "--strict"])
        == EXIT_REJECTED
    )
    assert "reference_errors" in capsys.readouterr().out


def test_export_can_be_imported_as_branch(run, corner_dir, tmp_path):
    run("adopt", tmp_path / "shop", corner_dir)
    export_dirs = dict(
        line.split()
        for line in run("export", tmp_path / "shop", "--without-id").splitlines()
    )
    assert not any(
        "_id" in document
        for document in read_exported_documents(export_dirs["Customers"])
    )

    branch_dir = tmp_path / "branches" / "7"
    branch_dir.mkdir(parents=True)
    for name, export_dir in export_dirs.items():
        part_files = local_path(export_dir).rglob("part-*")
        (branch_dir / f"{name}.json").write_bytes(
            b"".join(part.read_bytes() for part in part_files)
        )
    report = run("import-branches", tmp_path / "office", tmp_path / "branches")
    assert report.count("loaded") == 4 and "rejected" not in report


def test_query_reads_warehouse_and_accepts_options(spark, run, corner, tmp_path):
    (tmp_path / "new.csv").write_text("id,name,price,stock\n2,Lamp,$25,1\n")
    assert "updated" in run("merge-catalog", corner.root, tmp_path / "new.csv")
    options = "--state", "NY", "--day", "2024-02-03", "--output", tmp_path / "picks"
    run("query", "state_day_pick_list", corner.root, *options)
    assert rows(
        spark.read.parquet(str(tmp_path / "picks")), "product_name", "units"
    ) == [("Lamp", 1)]


def test_saved_model_predicts_shipping_times_for_open_orders(
    spark, run, corner, small_dir, tmp_path
):
    run("query", "shipping_time_model", small_dir, "--model-dir", tmp_path / "model")
    run(
        "predict",
        corner.root,
        "shipping-times",
        tmp_path / "model",
        "--output",
        tmp_path / "days",
    )
    ((order_id, _, predicted_days),) = rows(spark.read.parquet(str(tmp_path / "days")))
    assert order_id == 102 and 0 < predicted_days < 30


@pytest.mark.parametrize(
    "arguments",
    [[], ["query", "unheard_of", "."], ["watch", ".", "--threshold", "lots"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
