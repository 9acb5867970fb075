"""Test the model stage, the order star schema and the dashboard queries on the mart."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    data_files,
    frame,
    measure_task_metric,
    to_tuples,
)
from varvelake.cli import main
from varvelake.errors import SurrogateKeyCollisionError
from varvelake.operators.dimensions import require_unique
from varvelake.plans import model, serving
from varvelake.plans.history import publish_history, reconcile_layers
from varvelake.plans.order_mart import build_order_star
from varvelake.plans.orders import trusted_orders
from varvelake.sources.feeds import FEED_SCHEMAS, feed_path, read_feed
from varvelake.sources.scratch import materialize
from varvelake.sources.tables import write_table


@pytest.mark.parametrize("database", [None, "analytics"])
def test_star_schema_is_registered_in_catalog_and_replaced_on_rerun(
    spark, awkward_dir, lake, database
):
    trusted_path = feed_path(awkward_dir, "trusted_series")
    prefix = f"{database}." if database else ""
    for _ in range(2):
        model.build_star_schema(spark, trusted_path, lake.mart, database=database)
    joined_df = spark.sql(
        f"SELECT * FROM {prefix}fato_principal LEFT JOIN {prefix}dim_tempo USING (data)"
    )
    assert joined_df.count() == spark.table(f"{prefix}trusted").count()
    assert joined_df.filter("NOT ano <=> year(data)").isEmpty()

    paths = {name: f"{lake.mart}/{name}" for name in ("absent", "dim_tempo")}
    data_dictionary_df = model.write_dictionary(spark, paths, lake.reports)
    assert {row.table_name for row in data_dictionary_df.collect()} == {"dim_tempo"}


def test_series_layout_supports_custom_columns(spark, lake):
    readings_df = spark.createDataFrame(
        [
            ("r1", "n", 1, 5, datetime(2024, 1, 1, 9)),
            ("r0", "n", 1, 7, datetime(2024, 1, 1, 18)),
        ],
        "reading string, site string, meter int, litres int, taken timestamp_ntz",
    )
    layout = model.SeriesLayout(["reading"], ["site", "meter"], "litres", "taken")
    day = date(2024, 1, 1)
    assert_rows_equal(
        model.build_feature_rows(readings_df, layout),
        [("r0", "n", 1, day, 7, 6.0, 1, 5, None)],
    )
    model.write_mart(readings_df, lake.mart, layout)
    series_df = serving.refresh_dashboard(spark, lake.mart, layout=layout)
    assert_rows_equal(series_df, [(day, 2024, 1, 1, 12.0, 2, 12.0, 6.0, 2)])


@pytest.mark.parametrize("record_key", [["r.n"], ["m`id", "dt.day"]])
def test_series_layout_supports_column_names_with_dots_and_backticks(
    spark, lake, as_if_huge, record_key
):
    days = [date(2024, 1, day) for day in range(1, 31)]
    rows = [(day.day, 7, day, float(day.day), "ab"[day.day % 2]) for day in days]
    schema = (
        "`r.n` int, `m``id` int, `dt.day` date, `vl.total` double, `site.name` string"
    )
    write_table(frame(spark, rows, schema), lake.trusted)
    layout = model.SeriesLayout(
        record_key, ["m`id"], "vl.total", "dt.day", ["site.name"]
    )
    model.run_model(spark, lake.trusted, lake.mart, lake.features, lake.reports, layout)

    features_df = spark.read.parquet(lake.features).select(
        "rank_valor", "lag_1d", "lag_7d"
    )
    assert_rows_equal(
        features_df,
        [(31 - n, n - 1.0, n - 7.0 if n > 7 else None) for n in range(2, 31)],
    )
    filters = {"ano": [2024], "site.name": ["a"]}
    kpis, series_df = serving.serve_dashboard(spark, lake.mart, filters, layout)
    assert kpis == (240.0, 16.0, 15)
    assert to_tuples(series_df)[0] == (days[1], 2024, 1, 1, 2.0, 1, 2.0)
    expected_options = [
        ("ano", "2024", 1, 30),
        ("site.name", "a", 1, 15),
        ("site.name", "b", 2, 15),
    ]
    assert_rows_equal(
        serving.get_dashboard_filter_options(spark, lake.mart, layout), expected_options
    )
    stats_df = serving.write_report(spark, lake.mart, lake.reports, layout)
    assert_rows_equal(
        stats_df.filter("column_name = 'vl.total'").select("p50"), [(15.5,)]
    )
    (first_row,) = serving.report_extract(
        model.read_mart(spark, lake.mart).fact, 1, layout
    ).collect()
    assert first_row["dt.day"] == days[0]


@pytest.mark.parametrize("record_key", [["n"], ["day"]])
def test_empty_entity_key_yields_single_series_with_null_dates_last(spark, record_key):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    rows = [(1, None, 3.0), (2, second_day, 2.0), (3, first_day, 1.0)]
    trusted_df = spark.createDataFrame(rows, "n int, day date, valor double")
    features_df = model.build_feature_rows(
        trusted_df, model.SeriesLayout(record_key, (), date="day")
    )
    assert_rows_equal(
        features_df.select("day", "lag_1d"), [(second_day, 1.0), (None, 2.0)]
    )


def test_dashboard_filters_by_year_sorts_by_date_and_is_read_only(
    spark, awkward_dir, lake
):
    mart = model.write_mart(read_feed(spark, awkward_dir, "trusted_series"), lake.mart)
    files_before = data_files(lake.mart)
    series = serving.refresh_dashboard(spark, lake.mart, [2023, 2025]).collect()
    assert [row.data for row in series] == sorted(row.data for row in series)
    assert series[0].registros == mart.fact.filter("year(data) IN (2023, 2025)").count()
    assert serving.refresh_dashboard(spark, lake.mart, []).isEmpty()

    days = [row.data for row in serving.dashboard_rows(mart).collect()]
    assert days == sorted(days, key=lambda day: day or date.max) and days[-1] is None
    assert data_files(lake.mart) == files_before


def test_record_and_entity_keys_are_configurable_from_raw_to_features(spark, lake):
    raw_values = [("api", 1, 1.0), ("lote", 1, 10.0), ("api", 2, 2.0)]
    raw_values += [("lote", 3, 30.0), ("api", 2, 4.0)]
    rows = [
        (n, datetime(2025, 1, 1), 1, amount, f"2024-01-0{day}", source, None)
        for n, (source, day, amount) in enumerate(raw_values)
    ]
    records_df = spark.createDataFrame(rows, FEED_SCHEMAS["raw_records"])

    def compute_lags(record_key, entity_key):
        layout = model.SeriesLayout(record_key, entity_key)
        features_df = model.build_feature_rows(
            publish_history(records_df, lake, layout), layout
        )
        return features_df.select("origem", "valor", "lag_1d")

    lags_df = compute_lags(("id", "data", "origem"), ("id", "origem"))
    assert_rows_equal(lags_df, [("api", 4.0, 1.0), ("lote", 30.0, 10.0)])
    assert_rows_equal(compute_lags(("id", "data"), ("origem",)), [("lote", 30.0, 10.0)])


def test_dashboard_and_report_handle_arbitrary_filters_and_missing_columns(spark, lake):
    first_day = date(2024, 1, 1)
    second_day = date(2025, 6, 1)
    rows = [
        (1, 2.0, first_day, "api"),
        (2, 4.0, second_day, "api"),
        (3, 9.0, second_day, None),
    ]
    rows.append((4, 1.0, None, "api"))
    trusted_df = spark.createDataFrame(
        rows, "id int, valor double, data date, origem string"
    )
    layout = model.SeriesLayout(["id"], attributes=["origem"])
    mart = model.write_mart(trusted_df, lake.mart, layout)

    def query_dashboard(**filters):
        kpis, series_df = serving.serve_dashboard(spark, lake.mart, filters, layout)
        return kpis, [(row.data, row.valor) for row in series_df.collect()]

    assert query_dashboard() == ((15.0, 5.0, 3), [(first_day, 2.0), (second_day, 13.0)])
    assert query_dashboard(origem=["api"], mes=[6], canal=["web"]) == (
        (4.0, 4.0, 1),
        [(second_day, 4.0)],
    )
    assert query_dashboard(ano=[]) == ((0.0, None, 0), [])
    expected_options = [
        ("ano", "2024", 1, 1),
        ("ano", "2025", 2, 2),
        ("origem", "api", 1, 3),
    ]
    assert_rows_equal(
        serving.get_dashboard_filter_options(spark, lake.mart, layout), expected_options
    )

    serving.write_report(spark, lake.mart, lake.reports, layout)
    write_table(mart.fact.drop("valor"), f"{lake.mart}/{model.FACT}")
    assert query_dashboard(ano=[2025]) == ((0.0, 0.0, 2), [])
    stats_df = serving.write_report(spark, lake.mart, lake.reports, layout)
    assert_rows_equal(
        stats_df.select("column_name", "total_rows"), [("id", 4), ("data", 4)]
    )
    assert spark.read.parquet(f"{lake.reports}/daily_sums").isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_year_filter_prunes_other_years_and_cli_prints_every_day(
    spark, lake, configure, capsys
):
    configure("spark.sql.shuffle.partitions", 64)
    trusted_df = spark.range(21_920).selectExpr(
        "id", "1D AS valor", "date_add('2020-01-01', int(id % 2192)) AS data"
    )
    mart = model.write_mart(trusted_df, lake.mart, model.SeriesLayout(["id"]))
    filtered_df = serving.filter_facts(mart, {"ano": [2022]})
    assert measure_task_metric(spark, "inputRecords", filtered_df.toArrow) == 3650
    assert (
        main(
            [
                "dashboard",
                lake.mart,
                "--years",
                "2022",
                "--filter",
                "trimestre",
                "1",
                "2",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("|2022-") == 181


def test_surrogate_keys_are_unique_stable_and_preserve_referential_integrity(
    spark, awkward_dir, lake
):
    orders_df = materialize(
        trusted_orders(read_feed(spark, awkward_dir, "raw_orders"), "id_produto")
    )
    products_df = read_feed(spark, awkward_dir, "raw_products")

    def get_surrogate_keys(star):
        region_df = star.region.select("regiao", "regiao_sk")
        product_df = star.product.select("id_produto", "produto_sk")
        return dict(to_tuples(region_df) + to_tuples(product_df))

    one_region_df = orders_df.filter("regiao = 'SUL'")
    one_product_df = products_df.filter("id_produto = 3")
    initial_keys = get_surrogate_keys(
        build_order_star(one_region_df, one_product_df, lake.mart)
    )
    star = build_order_star(orders_df, products_df, lake.mart)
    assert initial_keys and initial_keys.items() < get_surrogate_keys(star).items()
    dimensions = {
        "data": star.time,
        "regiao_sk": star.region,
        "produto_sk": star.product,
    }
    for join_key, dimension_df in dimensions.items():
        assert (
            dimension_df.select(join_key).dropna().distinct().count()
            == dimension_df.count()
        )
        assert (
            star.fact.dropna(subset=join_key)
            .join(dimension_df, join_key, "left_anti")
            .isEmpty()
        )


def test_surrogate_key_collision_raises(spark):
    with pytest.raises(SurrogateKeyCollisionError, match="2 members have key = 0"):
        require_unique(spark.range(3).selectExpr("id % 2 AS key"), "key")


def test_reconciliation_flags_mismatched_months(spark):
    trusted_df = spark.range(1, 4).selectExpr(
        "make_date(2024, int(id), 1) AS data", "10D AS valor"
    )
    fact_df = trusted_df.filter("month(data) > 1").selectExpr(
        "data", "valor + month(data) - 2 AS valor"
    )
    reconciliation_df = reconcile_layers(
        trusted_df, trusted_df, fact_df, fact_df
    ).select("periodo", "balanced")
    assert_rows_equal(
        reconciliation_df, [("2024-01", False), ("2024-02", True), ("2024-03", False)]
    )
