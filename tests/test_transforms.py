"""Test transform outputs, reports and validation failures. All file contents are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, data_files, write_files
from varvelake.errors import (
    ContractViolationError,
    DiscardLimitExceededError,
    MalformedRawDataError,
)
from varvelake.operators.cleaning import Deduplicate, Rewrite
from varvelake.operators.contract import Contract, Field
from varvelake.operators.dedup import keep_first
from varvelake.plans.audited_transform import order_dataset, run_audited_transform
from varvelake.plans.basic_transform import transform_files
from varvelake.plans.order_gates import gate_loads, split_into_quarantine
from varvelake.queries import custom_datasets, raw
from varvelake.sources.feeds import read_feed
from varvelake.sources.parsed import FILE_ORDER


def records_to_json(*rows):
    return json.dumps([dict(zip(["id", "valor", "data"], row)) for row in rows])


def orders(*row_overrides):
    defaults = {"ano": 2024, "mes": 1, "categoria": " livros", "valor": 1}
    rows = [
        {"id_pedido": f"P{n}", **defaults, **overrides}
        for n, overrides in enumerate(row_overrides)
    ]
    return json.dumps(rows)


def read_report_verdict(lake) -> str:
    (verdict,) = pq.read_table(f"{lake.reports}/quality_summary")[
        "veredicto"
    ].to_pylist()
    return verdict


@pytest.fixture
def basic(spark, lake):
    def run_transform(files, **options):
        raw_dir = write_files(Path(lake.raw), files)
        return transform_files(spark, raw_dir, lake.trusted, lake.reports, **options)

    return run_transform


@pytest.fixture
def audited(spark, lake):
    def run_transform(files, **options):
        dataset = replace(order_dataset(), **options)
        raw_dir = write_files(Path(lake.raw), files)
        return run_audited_transform(
            spark, dataset, raw_dir, lake.trusted, lake.reports
        )

    return run_transform


def test_invalid_latest_record_drops_id_unless_filtered_first(basic):
    files = {
        "a.json": records_to_json(
            (1, 5, "2024-01-01"), (1, -1, "2024-01-02"), (2, 0, "2024-01-01")
        )
    }
    assert_rows_equal(basic(files), [(2, 0.0, "2024-01-01")])
    assert_rows_equal(
        basic(files, filter_first=True),
        [(1, 5.0, "2024-01-01"), (2, 0.0, "2024-01-01")],
    )


def test_contract_violation_leaves_trusted_table_unchanged(spark, lake, basic):
    basic({"a.json": records_to_json((1, 5, "2024-01-01")), "cut.json": "[{"})
    assert_rows_equal(
        spark.read.parquet(f"{lake.reports}/rejects").select("file_path"),
        [("cut.json",)],
    )
    published_files = data_files(lake.trusted)
    with pytest.raises(ContractViolationError):
        basic({"b.json": records_to_json((0, 1, "2024-01-01"), (2, 1, None))})
    assert data_files(lake.trusted) == published_files
    assert_rows_equal(
        spark.read.parquet(f"{lake.reports}/failure_cases"),
        [(0, "id", "greater_than", "0"), (2, "data", "not_nullable", None)],
    )


def test_audited_transform_writes_partitions_and_quality_report(spark, lake, audited):
    duplicate_order = {"id_pedido": "P0", "valor": 9}
    files = {"a.json": orders({}, duplicate_order, {"mes": "02"}, {}, {"ano": 2019.6})}
    for _ in range(2):
        trusted_df = audited(files).select(
            "id_pedido", "mes", "categoria", "regiao", "valor"
        )
        common_values = ("Livros", "NÃO INFORMADA", 1.0)
        assert_rows_equal(
            trusted_df,
            [
                ("P0", 1, *common_values),
                ("P2", 2, *common_values),
                ("P3", 1, *common_values),
            ],
        )
    partitions = {str(Path(name).parent) for name in data_files(lake.trusted)}
    assert partitions == {"ano=2024/mes=1", "ano=2024/mes=2"}
    summary_df = spark.read.parquet(f"{lake.reports}/quality_summary")
    assert_rows_equal(summary_df.drop("gerado_em"), [(4, 3, 1, 25.0, 30, "APROVADO")])
    discards_df = spark.read.parquet(f"{lake.reports}/quality_discards")
    assert_rows_equal(discards_df, [(1, "duplicata por id_pedido", 1, 25.0)])


@pytest.mark.parametrize(
    ("text", "stop", "reason"),
    [
        (orders({})[:-1], MalformedRawDataError, "1 raw files"),
        (orders({"ano": "last"}), ContractViolationError, "ano_convertible"),
        (orders({"mes": 1.5}), ContractViolationError, "mes_convertible"),
        (orders({"valor": -1}), ContractViolationError, "valor_not_negative"),
        (
            orders({}, {}, {}, {"valor": "NaN"}),
            ContractViolationError,
            "valor_convertible",
        ),
        (orders({"ano": 2019}), ContractViolationError, "table_not_empty"),
        (
            orders({}, {"valor": None}),
            DiscardLimitExceededError,
            r"50.00% .*limit: 30%",
        ),
    ],
)
def test_validation_failure_is_reported_and_writes_no_trusted_data(
    lake, audited, text, stop, reason
):
    with pytest.raises(stop, match=reason):
        audited({"a.json": text})
    assert not Path(lake.trusted).exists()
    assert read_report_verdict(lake) == (
        "REPROVADO" if stop is DiscardLimitExceededError else "CONTRATO"
    )


def test_failed_export_is_not_reported_as_approved(lake, audited):
    audited({"a.json": orders({})})
    with pytest.raises(PySparkException):
        audited({}, steps=[Rewrite({"regiao": F.raise_error("stop").cast("string")})])
    assert read_report_verdict(lake) == "FALHOU"


def test_validate_after_cleaning_checks_only_remaining_rows(lake, audited):
    options = {"validate_after_cleaning": True, "limit_pct": 50, "partition_by": ()}
    assert audited({"a.json": orders({}, {"valor": -1})}, **options).count() == 1
    with pytest.raises(ContractViolationError, match="mes_in_domain"):
        audited({"a.json": orders({}, {"mes": 13})}, **options)
    assert read_report_verdict(lake) == "CONTRATO"


@pytest.mark.parametrize(
    "files",
    [
        {
            "a.json": '[{"Nº do pedido": "P", "count": "2", "line": "x", "index": "2024-01-02"}]'
        },
        {"a.csv": "Nº do pedido,count,line,index\nP,2,x,2024-01-02\n"},
    ],
    ids=["json", "csv"],
)
def test_field_names_can_contain_spaces_or_match_internal_columns(audited, files):
    field_types = {
        "Nº do pedido": "string",
        "count": "int",
        "line": "string",
        "index": "date",
    }
    trusted_df = audited(
        files,
        pattern=next(iter(files)),
        projection=lambda df: df,
        contract=Contract([Field(name, dtype) for name, dtype in field_types.items()]),
        steps=[Deduplicate("repeat", keep_first(["Nº do pedido"], FILE_ORDER))],
        partition_by=["index", "Nº do pedido"],
    )
    assert_rows_equal(
        trusted_df.select(*field_types), [("P", 2, "x", date(2024, 1, 2))]
    )


def test_field_names_can_contain_dots_and_backticks(audited):
    field_types = {"nr.`pedido`": "string", "vl.total": "double", "dt.ano": "int"}
    trusted_df = audited(
        {"a.csv": "nr.`pedido`,vl.total,dt.ano\nP,2.5,2024\nP,9,2024\n"},
        pattern="*.csv",
        projection=lambda df: df,
        contract=Contract([Field(name, dtype) for name, dtype in field_types.items()]),
        steps=[Deduplicate("repeat", keep_first(["nr.`pedido`"], FILE_ORDER))],
        partition_by=["dt.ano"],
        limit_pct=50,
    )
    assert_rows_equal(trusted_df, [("a.csv", 1, "P", 2.5, 2024)])


def test_custom_datasets_match_pandas(spark, sample_dir):
    exports_pdf = (
        raw.raw_csv_scan(spark, sample_dir)
        .toPandas()
        .sort_values("file_path", kind="stable")
    )
    clean_exports_pdf = exports_pdf[exports_pdf.ano.between(2020, 2025)].dropna(
        subset="id_pedido"
    )
    clean_exports_pdf = clean_exports_pdf.drop_duplicates("id_pedido").query(
        "1 <= mes <= 12 and valor >= 0"
    )
    clean_exports_pdf = clean_exports_pdf.dropna(subset="categoria").astype(
        {"ano": int}
    )

    sales_pdf = (
        raw.raw_union_by_name(spark, sample_dir).toPandas().dropna(subset="canal")
    )
    clean_sales_pdf = sales_pdf.dropna(subset="id_pedido").query("valor >= 0")
    clean_sales_pdf = clean_sales_pdf.sort_values(["file_path", "record_position"])
    clean_sales_pdf = clean_sales_pdf.drop_duplicates("id_pedido", keep="last")

    expected = [
        (
            name,
            f"{partition_col}={value}",
            len(group),
            group.valor.sum(),
            len(input_pdf),
            discard_pct,
            None,
        )
        for name, partition_col, input_pdf, clean_pdf in [
            ("csv_order_exports", "ano", exports_pdf, clean_exports_pdf),
            ("channel_sales", "canal", sales_pdf, clean_sales_pdf),
        ]
        for discard_pct in [round(100 - 100 * len(clean_pdf) / len(input_pdf), 2)]
        for value, group in clean_pdf.groupby(partition_col)
    ]
    assert_rows_equal(
        custom_datasets.transform_custom_dataset(spark, sample_dir), expected
    )


def test_only_approved_loads_are_published(spark, awkward_dir, lake):
    verdicts_df = gate_loads(
        read_feed(spark, awkward_dir, "raw_orders"), lake.trusted, lake.reports
    )
    assert {row.veredicto for row in verdicts_df.collect()} == {
        "APROVADO",
        "REPROVADO",
        "CONTRATO",
    }
    approved_df = verdicts_df.where("veredicto = 'APROVADO'").select(
        "loaded_at", "published_rows"
    )
    assert_rows_equal(
        spark.read.parquet(lake.trusted).groupBy("loaded_at").count(), approved_df
    )


def test_rerunning_quarantine_split_overwrites_both_tables(spark, awkward_dir, lake):
    orders_df = read_feed(spark, awkward_dir, "raw_orders")
    split_into_quarantine(orders_df, lake.trusted, lake.quarantine)
    october_df = orders_df.where("mes = 10")
    trusted_df, quarantine_df = split_into_quarantine(
        october_df, lake.trusted, lake.quarantine
    )
    stored_ids_df = trusted_df.select("row_id").union(quarantine_df.select("row_id"))
    assert_rows_equal(stored_ids_df, october_df.select("row_id"))
    assert_rows_equal(
        quarantine_df.drop("motivo"),
        october_df.join(quarantine_df, "row_id", "left_semi"),
    )
