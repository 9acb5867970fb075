"""Two example dataset configs for the audited transform. Use either as a template for your own."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varvelake.errors import DataValidationError
from varvelake.functions.numbers import is_valid_amount
from varvelake.functions.text import strip
from varvelake.operators.cleaning import Deduplicate, Discard, Rewrite
from varvelake.operators.contract import (
    NOT_EMPTY,
    Contract,
    Field,
    greater_than_or_equal_to,
)
from varvelake.operators.dedup import keep_first, keep_latest
from varvelake.plans import orders
from varvelake.plans.audited_transform import DatasetConfig, run_audited_transform
from varvelake.plans.lake import Lake
from varvelake.plans.reports import QUALITY_SUMMARY
from varvelake.sources.feeds import feed_path
from varvelake.sources.parsed import FILE_ORDER
from varvelake.sources.scratch import create_small_df
from varvelake.sources.tables import read_table

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "dataset string, partition string, row_count bigint, valor double, "
    "total_inicial bigint, pct_descartado double, stopped_by string"
)


def csv_order_exports() -> DatasetConfig:
    """Return the config for CSV order exports in dated folders; bad rows are dropped, not fatal."""
    return DatasetConfig(
        pattern="**/*.csv",
        contract=orders.ORDER_CONTRACT,
        steps=[
            *orders.pre_dedup_steps(),
            Deduplicate(orders.DUPLICATE, keep_first(["id_pedido"], FILE_ORDER)),
            *orders.post_dedup_steps(),
            Rewrite(orders.standardized_name_columns()),
        ],
        partition_by=["ano"],
        limit_pct=40,
        skip_malformed=True,
        validate_after_cleaning=True,
    )


def channel_sales() -> DatasetConfig:
    """Return the config for the latest amount per order with a channel, partitioned by channel."""

    def project_channel_sales(records: DataFrame) -> DataFrame:
        channel_orders = records.withColumn(
            "canal", F.lower(strip(F.col("canal")))
        ).filter("canal <> ''")
        return channel_orders.withColumnRenamed("id_pedido", "pedido")

    return DatasetConfig(
        pattern="*.json",
        source_fields=["id_pedido", "canal", "valor"],
        projection=project_channel_sales,
        contract=Contract(
            [
                Field("pedido", "string"),
                Field("canal", "string"),
                Field("valor", "double", [greater_than_or_equal_to(0)]),
            ],
            [NOT_EMPTY],
        ),
        steps=[
            Discard("pedido nulo", F.col("pedido").isNull()),
            Discard("valor invalido", ~is_valid_amount(F.col("valor"))),
            Deduplicate("entrega anterior", keep_latest(["pedido"], FILE_ORDER)),
        ],
        partition_by=["canal"],
        limit_pct=50,
        validate_after_cleaning=True,
    )


def _transform_and_summarize(
    spark: SparkSession, name: str, config: DatasetConfig, raw_dir: str
) -> DataFrame:
    lake = Lake.temporary(spark)
    try:
        trusted = run_audited_transform(
            spark, config, raw_dir, lake.trusted, lake.reports
        )
    except DataValidationError as exc:
        logger.error("%s was not published: %s", name, exc)
        return create_small_df(
            spark, [{"dataset": name, "stopped_by": str(exc)}], _OUTCOME_SCHEMA
        )
    summary = read_table(spark, f"{lake.reports}/{QUALITY_SUMMARY}").first()
    partition_path = F.concat_ws(
        "/", *[F.concat(F.lit(f"{key}="), key) for key in config.partition_by]
    )
    return trusted.groupBy(
        F.lit(name).alias("dataset"), partition_path.alias("partition")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("valor").alias("valor"),
        F.lit(summary.total_inicial).cast("bigint").alias("total_inicial"),
        F.lit(summary.pct_descartado).alias("pct_descartado"),
        F.lit(None).cast("string").alias("stopped_by"),
    )


def transform_custom_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited transform on both datasets and summarize the published output.

    Returns one row per published partition, with the dataset's input row count and discard
    percentage. A dataset that fails validation gets a single row with the error message.
    """
    summaries = [
        _transform_and_summarize(
            spark,
            "csv_order_exports",
            csv_order_exports(),
            feed_path(data_dir, "csv_files"),
        ),
        _transform_and_summarize(
            spark, "channel_sales", channel_sales(), feed_path(data_dir, "order_files")
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)
