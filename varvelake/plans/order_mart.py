"""Star schema for orders: a fact table with time, region and product dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from varvelake.operators.dedup import keep_latest, deduplicate
from varvelake.operators.dimensions import (
    join_dimensions,
    require_unique,
    with_surrogate_key,
)
from varvelake.operators.features import (
    nulls_last,
    filter_known_lag,
    with_periodic_features,
    with_trailing_window,
)
from varvelake.operators.joins import lookup_join
from varvelake.plans.model import write_time_dimension
from varvelake.plans.orders import month_start, order_totals, standardized_name_columns
from varvelake.sources.scratch import materialize
from varvelake.sources.tables import write_table

ORDER_FACT = "fato_pedidos"
REGION_DIMENSION = "dim_regiao"
PRODUCT_DIMENSION = "dim_produto"
VERSIONED_FACT = "fato_pedidos_versao"
PRODUCT_HISTORY = "dim_produto_versao"

_LATEST_VERSION_RULE = keep_latest(
    ["id_produto"], ["atualizado_em", "nome", "descricao"]
)


class OrderStarSchema(NamedTuple):
    fact: DataFrame
    time: DataFrame
    region: DataFrame
    product: DataFrame

    def flattened(self) -> DataFrame:
        """Return the fact table denormalized with quarter, region name and product name."""
        return join_dimensions(
            self.fact,
            {
                "produto_sk": self.product.select("produto_sk", "nome"),
                "regiao_sk": self.region.select("regiao_sk", "regiao"),
                "data": self.time.select("data", "trimestre"),
            },
        )


def write_product_dimension(catalogue: DataFrame, mart_dir: str) -> DataFrame:
    """Write the product dimension with the latest catalogue version of each product."""
    latest = deduplicate(catalogue.dropna(subset="id_produto"), _LATEST_VERSION_RULE)
    dimension = with_surrogate_key(latest, "id_produto", "produto_sk")
    return write_table(dimension, f"{mart_dir}/{PRODUCT_DIMENSION}")


def write_region_dimension(orders: DataFrame, mart_dir: str) -> DataFrame:
    """Write one row per standardized region name, with its source spelling and row counts."""
    spelling_counts = orders.groupBy("regiao").count()
    regions = spelling_counts.groupBy(
        standardized_name_columns()["regiao"].alias("regiao")
    ).agg(F.count("regiao").alias("spellings"), F.sum("count").alias("row_count"))
    dimension = with_surrogate_key(regions, "regiao", "regiao_sk")
    written = write_table(dimension, f"{mart_dir}/{REGION_DIMENSION}")
    require_unique(written, "regiao_sk")
    return written


def build_order_star(
    trusted: DataFrame, catalogue: DataFrame, mart_dir: str
) -> OrderStarSchema:
    """Rebuild the three dimensions and the fact table from the stored trusted orders.

    Foreign keys are looked up in the stored dimensions, which guarantees referential integrity.
    Orders with an unknown product are kept with a null product key.
    """
    dated_orders = trusted.select(
        "id_pedido", "valor", month_start(), "regiao", "id_produto"
    )
    time_dim = write_time_dimension(dated_orders, mart_dir)
    region_dim = write_region_dimension(trusted, mart_dir)
    product_dim = write_product_dimension(catalogue, mart_dir)
    orders_with_keys = join_dimensions(
        dated_orders,
        {
            "id_produto": product_dim.select("id_produto", "produto_sk"),
            "regiao": region_dim.select("regiao", "regiao_sk"),
        },
    )
    fact = write_table(orders_with_keys.drop("regiao"), f"{mart_dir}/{ORDER_FACT}")
    return OrderStarSchema(fact, time_dim, region_dim, product_dim)


def write_product_history(catalogue: DataFrame, mart_dir: str) -> DataFrame:
    """Write the SCD Type 2 product dimension, with one row per product and update timestamp.

    Each version covers ``[valid_from, valid_to)``; a null ``valid_from`` means no lower bound.
    Timestamp ties are resolved by taking the maximum name.
    """
    valid_from = F.col("atualizado_em").alias("valid_from")
    grouped = catalogue.dropna(subset="id_produto").groupBy("id_produto", valid_from)
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("valid_from")

    def compute_valid_to(descending_window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": F.lag("valid_from").over(descending_window)}

    versions = materialize(grouped.agg(F.max("nome").alias("nome")))
    periods = with_trailing_window(
        versions, ["id_produto"], nulls_last(age), compute_valid_to, reach=1
    )
    dimension = periods.select(
        F.xxhash64("id_produto", "valid_from").alias("versao_sk"), "*"
    )
    path = f"{mart_dir}/{PRODUCT_HISTORY}"
    return write_table(
        dimension, path, approve=lambda written: require_unique(written, "versao_sk")
    )


def write_versioned_fact(
    orders: DataFrame, history: DataFrame, mart_dir: str
) -> DataFrame:
    """Write one fact per stored clean order, with its product version key as of the month start.

    Only versions valid at the start of a month can match, so each product has at most one
    candidate per month. This bounded list is collected into one row to avoid a range join.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    pre_start_date = (valid_from - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    first_month = F.add_months(F.trunc(pre_start_date, "month"), 1)
    versions = F.collect_list(F.struct(first_month.alias("since"), "versao_sk"))
    versions_by_product = (
        history.filter(
            F.coalesce(first_month.cast("timestamp_ntz") < valid_to, F.lit(True))
        )
        .groupBy("id_produto")
        .agg(versions.alias("versions"))
    )
    candidate_versions = F.filter(
        "versions", lambda v: v.since.isNull() | (v.since <= F.col("data"))
    )
    dated_orders = orders.select("id_pedido", "id_produto", "valor", month_start())
    fact = lookup_join(
        dated_orders, materialize(versions_by_product), "id_produto"
    ).select(
        *dated_orders.columns,
        F.array_max(candidate_versions)["versao_sk"].alias("versao_sk"),
    )
    return write_table(fact, f"{mart_dir}/{VERSIONED_FACT}")


def build_segment_features(orders: DataFrame, feature_path: str) -> DataFrame:
    """Rebuild the feature table of monthly totals per category and region from clean orders.

    Orders are pre-aggregated so that names are standardized per group rather than per order.
    """
    segment_keys = ["categoria", "regiao"]
    partial_totals = order_totals(orders, [*segment_keys, "ano", "mes"]).withColumns(
        standardized_name_columns()
    )
    monthly_totals = order_totals(partial_totals, [*segment_keys, month_start()]).drop(
        "pedidos"
    )
    features = with_periodic_features(monthly_totals, segment_keys, "data", "valor")
    return write_table(filter_known_lag(features), feature_path)
