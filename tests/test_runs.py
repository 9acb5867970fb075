"""Tests for end-to-end pipeline runs, persisted run state and the CLI."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests.awkward_feeds import write_feeds
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    to_tuples,
    write_files,
)
from varvelake.cli import main
from varvelake.errors import MissingInput
from varvelake.plans import retraction
from varvelake.plans.lake import run_stages
from varvelake.plans.medallion import MONTHLY_ORDERS, register_lake_tables, order_stages
from varvelake.plans.orders import ORDER_PARTITIONS, clean_orders, order_totals
from varvelake.plans.reports import (
    DASHBOARD_SERIES,
    DATA_DICTIONARY,
    RECONCILIATION,
    STATISTICS,
)
from varvelake.queries import features, mart
from varvelake.sources.feeds import feed_path, read_feed
from varvelake.sources.tables import write_table


@pytest.mark.parametrize("failing", ["a", "b", "c"])
def test_resumed_run_skips_completed_stages(spark, lake, failing):
    started_stages = []

    def run_stage(name):
        started_stages.append(name)
        if name == failing and started_stages.count(name) == 1:
            raise InterruptedError

    stages = {name: partial(run_stage, name) for name in "abc"}
    with pytest.raises(InterruptedError):
        run_stages(spark, lake, stages, run_id="monday")
    run_stages(spark, lake, stages, run_id="monday")
    assert started_stages == sorted(["a", "b", "c", failing])
    run_stages(spark, lake, stages, run_id="tuesday")
    assert started_stages[4:] == ["a", "b", "c"]


def test_partially_written_layer_is_not_read_and_is_replaced_on_resume(
    spark, awkward_dir, lake
):
    source_df = read_feed(spark, awkward_dir, "raw_orders")
    stages = order_stages(spark, lake, source_df)

    def write_partial_output_then_fail():
        write_table(source_df.filter("ano = 2019"), lake.trusted, ORDER_PARTITIONS)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            lake,
            {**stages, "transform": write_partial_output_then_fail},
            run_id="monday",
        )
    landed_files = data_files(lake.raw)
    with pytest.raises(MissingInput, match="needs stage 'transform'"):
        run_stages(spark, lake, stages, only="model")

    assert (
        main(["run", lake.root, "--orders", "--run-id", "monday", "--limit-pct", "99"])
        == 0
    )
    assert data_files(lake.raw) == landed_files
    expected_df = order_totals(clean_orders(source_df), ORDER_PARTITIONS)
    assert_rows_equal(spark.read.parquet(f"{lake.mart}/{MONTHLY_ORDERS}"), expected_df)


def test_order_run_over_discard_limit_reports_failure_and_preserves_tables(
    spark, tmp_path, lake
):
    loaded_at = datetime(2025, 1, 1)
    orders = [
        (n, loaded_at, key, 2024, 1, "x", None, 1.0) for n, key in enumerate("ABCA")
    ]
    source = feed_path(write_feeds(tmp_path, {"raw_orders": orders}), "raw_orders")
    assert main(["run", lake.root, "--orders", "--source", source]) == 0
    published_files = data_files(lake.trusted), data_files(lake.mart)
    assert (
        main(["run", lake.root, "--orders", "--source", source, "--limit-pct", "20"])
        == 1
    )
    assert (data_files(lake.trusted), data_files(lake.mart)) == published_files

    reports_df = spark.read.parquet(f"{lake.reports}/runs/*/quality_summary")
    expected = [(25.0, "APROVADO"), (25.0, "REPROVADO")]
    assert_rows_equal(reports_df.select("pct_descartado", "veredicto"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{lake.reports}/dashboard_headline"), [(3.0, 1.0, 3)]
    )
    new_session = spark.newSession()
    assert register_lake_tables(new_session, lake) == [
        "trusted",
        "dim_tempo",
        "fato_principal",
        MONTHLY_ORDERS,
    ]
    joined_df = new_session.sql(
        "SELECT id_pedido, ano FROM fato_principal JOIN dim_tempo USING (data)"
    )
    assert_rows_equal(joined_df, new_session.sql("SELECT id_pedido, ano FROM trusted"))


def test_retraction_recovers_from_failure_and_persists_across_runs(
    spark, tmp_path, lake, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    good_load_ts = datetime(2025, 1, 1)
    bad_load_ts = datetime(2025, 2, 1)
    records = [
        (1, good_load_ts, 1, 5.0, "2024-01-01"),
        (2, bad_load_ts, 1, 9.0, "2024-01-01"),
    ]
    records.append((3, bad_load_ts, 1, 9.0, "2024-01-02"))
    source = feed_path(write_feeds(tmp_path, {"raw_records": records}), "raw_records")
    run_args = ["run", lake.root, "--history", "--source", source, "--only"]
    assert [main([*run_args, stage]) for stage in ("ingest", "transform", "model")] == [
        0,
        0,
        0,
    ]
    landed_files = data_files(lake.raw)
    withdraw_args = ["withdraw", lake.root, "2025-02-01"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraction, "write_mart", simulate_failure)
        main(withdraw_args)

    assert main(withdraw_args) == 0
    assert_rows_equal(
        spark.read.parquet(f"{lake.mart}/fato_principal").select("valor"), [(5.0,)]
    )
    assert spark.read.parquet(f"{lake.mart}/dim_tempo").count() == 1
    assert spark.read.parquet(lake.features).isEmpty()
    actions_df = spark.read.parquet(f"{lake.reports}/retractions").select("action")
    assert_rows_equal(actions_df, [("reverted",), ("removed",)])
    recovered_files = data_files(lake.root)
    assert main(withdraw_args) == 0 and data_files(lake.root) == recovered_files
    assert main([*run_args, "transform"]) == 0 and data_files(lake.raw) == landed_files
    assert_rows_equal(spark.read.parquet(lake.trusted).select("row_id"), [(1,)])


def test_pipeline_run_is_idempotent(spark, awkward_dir, lake):
    def read_outputs():
        names = (DASHBOARD_SERIES, STATISTICS, DATA_DICTIONARY)
        report_paths = [f"{lake.reports}/{name}" for name in names]
        return {
            path: spark.read.parquet(path).toArrow()
            for path in [lake.trusted, *report_paths]
        }

    run_args = ["run", lake.root, "--source", feed_path(awkward_dir, "raw_records")]
    assert main(run_args) == 0
    initial_outputs = read_outputs()
    landed_files = data_files(lake.raw)
    assert main(run_args) == 0
    assert main(["run", lake.root, "--only", "dashboard"]) == 0
    assert data_files(lake.raw) == landed_files
    for path, table in read_outputs().items():
        assert_rows_equal(table, to_tuples(initial_outputs[path]))


def test_contract_violation_stops_downstream_stages(spark, tmp_path, lake):
    record_with_id_0 = (1, datetime(2024, 1, 1), 0, 1.0, "2024-01-01")
    data_dir = write_feeds(tmp_path, {"raw_records": [record_with_id_0]})
    assert main(["run", lake.root, "--source", feed_path(data_dir, "raw_records")]) == 1
    assert {path.name for path in Path(lake.root).iterdir()} == {
        "raw",
        "reports",
        "state",
    }


def test_stages_can_run_individually(spark, awkward_dir, lake, capsys):
    commands = [
        ["ingest", feed_path(awkward_dir, "raw_records"), lake.raw],
        ["transform", lake.raw, lake.trusted, lake.reports, "--snapshots", "dataset"],
        ["model", lake.trusted, lake.mart, lake.features, lake.reports],
        [
            "dashboard",
            lake.mart,
            "--years",
            "2025",
            "--output",
            f"{lake.reports}/series",
        ],
        ["report", lake.mart, lake.reports],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert all(
        heading in stdout for heading in ("fato_principal", "total_acumulado", "p75")
    )


def test_exit_code_indicates_whether_transform_published(spark, tmp_path, lake, caplog):
    # Synthetic orders; the second is a duplicate of the first.
    order = {"id_pedido": "P", "ano": 2024, "mes": 1, "categoria": "x", "valor": 1}
    source_dir = write_files(
        tmp_path / "fetched", {"vendas_1.json": json.dumps([order, order])}
    )
    packed_path = f"{lake.raw}/orders.parquet"
    assert (
        main(["inventory", source_dir]) == main(["pack", source_dir, packed_path]) == 0
    )

    audit_args = ["audit", packed_path, lake.trusted, lake.reports]
    assert main([*audit_args, "--pattern", "compras_*.json"]) == 1
    assert main(audit_args) == 1
    assert "discarded 50.00%" in caplog.text and not Path(lake.trusted).exists()
    assert main(["document", lake.reports]) == 0
    report = Path(lake.reports, "quality_report.md").read_text()
    assert (
        "REPROVADO" in report and "| 1 | duplicata por id_pedido | 1 | 50.0 |" in report
    )
    assert main([*audit_args, "--limit-pct", "50"]) == 0
    assert spark.read.parquet(lake.trusted).count() == 1


@pytest.mark.parametrize("raw_format", ["jsonl", "parquet"])
def test_landed_orders_can_be_audited(spark, tmp_path, lake, raw_format):
    january = datetime(2024, 1, 31)
    february = datetime(2024, 2, 29)
    orders = [
        (5, january, "A", 2024, 1, "livros", None, 1.0),
        (1, february, "A", 2024, 1, "livros", None, 9.0),
        (2, february, "B", 2024, 2, " jogos", "sul", 2.0),
        (3, february, None, 2019, 2, None, None, -1.0),
    ]
    source = feed_path(write_feeds(tmp_path, {"raw_orders": orders}), "raw_orders")
    assert (
        main(
            ["ingest", source, lake.raw, "--dataset", "a_b", "--raw-format", raw_format]
        )
        == 0
    )
    folders = [lake.raw, lake.trusted, lake.reports]
    assert main(["audit", *folders, "--snapshots", "a_b", "--limit-pct", "34"]) == 0
    assert_rows_equal(
        spark.read.parquet(lake.trusted).select(
            "id_pedido", "categoria", "valor", "file_path"
        ),
        [
            ("A", "Livros", 1.0, "a_b_20240131_000000"),
            ("B", "Jogos", 2.0, "a_b_20240229_000000"),
        ],
    )


def test_batch_merge_and_stream_can_share_target_table(spark, awkward_dir, lake):
    source = feed_path(awkward_dir, "raw_orders")
    assert main(["merge", source, lake.root, "--table", "trusted-orders"]) == 0
    merged_files = data_files(lake.trusted)
    assert main(["stream", source, lake.root, "--job", "trusted-orders"]) == 0
    assert data_files(lake.trusted) == merged_files != {}


def test_history_run_builds_features_and_reconciles_layers(spark, awkward_dir, lake):
    source = feed_path(awkward_dir, "raw_records")
    assert main(["run", lake.root, "--history", "--source", source]) == 0
    features_df = spark.read.parquet(lake.features)
    assert (
        assert_matches_sql(features_df, features.HISTORY_FEATURES_SQL, awkward_dir) > 0
    )
    reconciliation_df = spark.read.parquet(f"{lake.reports}/{RECONCILIATION}")
    assert (
        assert_matches_sql(
            reconciliation_df, mart.LAYER_RECONCILIATION_SQL, awkward_dir
        )
        > 0
    )

    assert main(["document", lake.reports]) == 0
    documents = {
        path.name: path.read_text() for path in Path(lake.reports).glob("*.md")
    }
    assert documents.keys() == {"data_dictionary.md", "report.md"}
    assert "| dim_tempo | dia_semana | 5 | bigint |" in documents["data_dictionary.md"]


def test_quarantine_and_star_commands_build_order_facts(
    spark, awkward_dir, lake, capsys
):
    source = feed_path(awkward_dir, "raw_orders")
    products_path = feed_path(awkward_dir, "raw_products")
    assert main(["quarantine", source, lake.trusted, lake.quarantine]) == 0
    assert main(["star", lake.trusted, products_path, lake.mart]) == 0
    facts_df = spark.read.parquet(f"{lake.mart}/fato_pedidos").select(
        "id_pedido", "id_produto"
    )
    statement = f"SELECT id_pedido, id_produto FROM ({mart.ORDER_FACTS_SQL})"
    assert assert_matches_sql(facts_df, statement, awkward_dir) > 0
    assert "duplicata por id_pedido" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "feed", "outputs", "options"),
    [
        ("gate", "raw_orders", ["trusted", "verdicts"], ["--limit-pct", "40"]),
        ("profile", "raw_products", ["profile"], []),
        ("profile", "raw_products", ["profile"], ["--approximate"]),
        ("outliers", "trusted_series", ["outliers"], []),
        (
            "forecast",
            "trusted_series",
            ["model", "scores"],
            ["--holdout-start", "2025-01-01"],
        ),
    ],
)
def test_commands_write_outputs(
    spark, awkward_dir, tmp_path, command, feed, outputs, options
):
    paths = [str(tmp_path / name) for name in outputs]
    assert main([command, feed_path(awkward_dir, feed), *paths, *options]) == 0
    assert not any(spark.read.parquet(path).isEmpty() for path in paths)
