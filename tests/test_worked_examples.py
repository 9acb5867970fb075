"""Test queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.awkward_feeds import write_feeds
from tests.support import NAN, assert_rows_equal
from varvelake.queries import (
    dashboard,
    features,
    incremental,
    mart,
    quality,
    raw,
    trusted,
)

JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))
MONDAY, TUESDAY, FRIDAY = (date(2024, 12, day) for day in (2, 3, 6))
ORDER = {"ano": 2024, "mes": 5, "categoria": "x", "valor": "2.5"}

FEEDS = {
    "raw_records": [
        (1, JAN, 1, 5.0, "2024-12-02"),
        (2, JAN, 1, 6.0, "2024-12-03"),
        (3, JAN, 2, 7.0, "2024-12-06"),
        (4, JAN, 0, 1.0, None),
        (5, FEB, 1, 5.0, "2024-12-02T10:00"),
        (6, FEB, 1, -6.0, "2024-12-03"),
        (7, FEB, 3, 8.0, "2024-12-06"),
    ],
    "raw_orders": [
        (1, JAN, "A", 2024, 12, " eletrônicos", None, 10.0, 1),
        (2, JAN, "B", 2025, 2, "livros", "sul", 20.0, 1),
        (3, JAN, "C", 2023, 1, "livros", "sul", 30.0, 2),
        (4, FEB, "A", 2024, 12, "livros", "sul", 99.0, 9),
        (5, FEB, "D", 2025, 2, "livros", "sul", NAN, None),
        (6, FEB, "E", 2025, 2, "LIVROS", "norte", 40.0, 2),
        (7, MAR, "F", 2025, 2, None, "sul", -1.0, None),
        (8, MAR, "G", 2019, 13, None, None, None, None),
    ],
    "loose_orders": [
        (1, "A", 2024.4, " 3 ", "x", None, "NaN"),
        (2, None, 2025.6, "mar", "x", None, "-1e1"),
    ],
    "raw_products": [
        (1, "first", None, None),
        (1, "fleeting", None, datetime(2025, 1, 15)),
        (1, "second", None, FEB),
        (1, "another", None, FEB),
        (1, "too late", None, datetime(2025, 2, 1, 0, 0, 0, 1)),
        (2, "only", None, JAN),
    ],
    "trusted_series": [
        (1, 1, 1.0, "2024-12-02"),
        (2, 1, 2.0, "2024-12-02 18:00"),
        (3, 1, NAN, "2024-12-06"),
        (4, 2, 6.0, "2024-12-03"),
        (5, 2, 100.0, "03/12/2024"),
    ],
    "order_files": [
        (
            "a.json",
            json.dumps([{"id_pedido": key, "regiao": None, **ORDER} for key in "ABCD"]),
        ),
        ("b.json", json.dumps([{"id_pedido": "A", "canal": "web", **ORDER}])),
    ],
}

EXPECTED = {
    raw.ingest_load_novelty: [(JAN, 3, 0, 0, 30), (FEB, 1, 1, 1, 57)],
    features.series_coverage: [
        (1, MONDAY, FRIDAY, 2, 3, 3, 1),
        (2, TUESDAY, TUESDAY, 1, 0, 0, 0),
    ],
    quality.contract_failure_cases: [
        (4, "id", "greater_than"),
        (4, "data", "not_nullable"),
        (6, "valor", "greater_than_or_equal_to"),
    ],
    quality.contract_coercion_failures: [
        (2, "id_pedido", "not_nullable", None),
        (2, "ano", "isin", None),
        (2, "mes", "coerce", "mar"),
        (2, "valor", "greater_than_or_equal_to", "-1e1"),
    ],
    quality.contract_required_columns: [
        ("a.json", 4, "", "", True),
        ("b.json", 1, "regiao", "canal", False),
    ],
    quality.contract_product_domain: [(4, "A", 9)],
    quality.quality_discard_log: [
        (1, "duplicata por id_pedido", 1, 14.29),
        (2, "categoria nula", 1, 14.29),
        (3, "valor negativo (corrompido)", 1, 14.29),
    ],
    quality.quality_report: [(7, 4, 3, 42.86, 30, "REPROVADO")],
    quality.quality_guardrail_stop: [(10, 42.86, True, 0), (30, 42.86, True, 0)],
    quality.quality_by_partition: [
        (2023, 1, 1, 0, 0, 0, 1),
        (2024, 12, 2, 1, 0, 0, 1),
        (2025, 2, 4, 0, 1, 1, 2),
    ],
    quality.load_quality_gate: [
        (JAN, 3, 0, 0.0, "APROVADO", 3),
        (FEB, 3, 0, 33.33, "REPROVADO", 0),
        (MAR, 1, 1, None, "CONTRATO", 0),
    ],
    dashboard.dashboard_refresh: [
        (MONDAY, 3.0, 9.0, 3.0, 4),
        (TUESDAY, 6.0, 9.0, 3.0, 4),
        (FRIDAY, 0.0, 9.0, 3.0, 4),
    ],
    dashboard.dashboard_filtered_kpis: [
        ("all", 100.0, 25.0, 4),
        ("recent", 70.0, 70 / 3, 3),
        ("segment", 10.0, 10.0, 1),
        ("none", 0.0, None, 0),
    ],
    dashboard.dashboard_filter_options: [
        ("ano", "2023", 1, 1),
        ("ano", "2024", 2, 1),
        ("ano", "2025", 3, 2),
        ("categoria", "Eletrônicos", 1, 1),
        ("categoria", "Livros", 2, 3),
        ("regiao", "NORTE", 1, 1),
        ("regiao", "NÃO INFORMADA", 2, 1),
        ("regiao", "SUL", 3, 2),
    ],
    dashboard.orders_dashboard_series: [
        (date(2024, 12, 1), 2024, 12, 4, 10.0, 1, 70.0, 70 / 3, 3),
        (date(2025, 2, 1), 2025, 2, 1, 60.0, 2, 70.0, 70 / 3, 3),
    ],
    mart.orders_audited_run: [
        (30, "APROVADO", 20.0, 2024, 5, 4, 10.0),
        (10, "REPROVADO", 20.0, 2024, 5, 4, 10.0),
    ],
    mart.orders_product_as_of: [
        ("A", 1, 10.0, date(2024, 12, 1), "first", None, datetime(2025, 1, 15)),
        ("B", 1, 20.0, FEB.date(), "second", FEB, datetime(2025, 2, 1, 0, 0, 0, 1)),
        ("C", 2, 30.0, date(2023, 1, 1), None, None, None),
        ("E", 2, 40.0, FEB.date(), "only", JAN, None),
    ],
    incremental.load_retraction: [
        (1, MONDAY, "reverted", 1, 5.0, 5, 5.0),
        (1, TUESDAY, "restored", 2, 6.0, None, None),
        (3, FRIDAY, "removed", None, None, 7, 8.0),
    ],
    trusted.trusted_compaction: [
        (2023, 1, 1, 30.0, 1, 1, 1, False),
        (2024, 12, 1, 10.0, 1, 1, 1, False),
        (2025, 2, 2, 60.0, 2, 2, 1, True),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("examples"), FEEDS)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the queries concurrently and yield their futures, keyed by query.

    Each result excludes hash and size columns and keeps only the leading columns under test.
    """

    def run_query(query):
        result_df = query(spark, data_dir).drop("versao_sk", "bytes_before")
        return result_df.select(result_df.columns[: len(EXPECTED[query][0])]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_rows_equal(results[query].result(), EXPECTED[query])


def test_validation_stops_at_first_failed_rule(spark, data_dir):
    failed_rules_df = quality.contract_first_failure(spark, data_dir).filter(
        "violations > 0"
    )
    expected = [
        ("ano_in_domain", 8, 1, True),
        ("mes_in_domain", 8, 1, False),
        ("categoria_not_null", 8, 2, False),
        ("valor_not_negative", 8, 1, False),
    ]
    assert_rows_equal(failed_rules_df.drop("rule_number"), expected)
