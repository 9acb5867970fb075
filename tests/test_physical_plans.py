"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from varvelake.plans.model import build_feature_rows
from varvelake.queries import dashboard, features, quality, raw, trusted
from varvelake.sources.feeds import read_feed


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda query: get_physical_plan(query(spark, sample_dir))


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (trusted.typed_projection, 0),
        (trusted.normalize_strings, 0),
        (trusted.impute_median, 0),
        (quality.contract_failure_cases, 0),
        (quality.contract_product_domain, 0),
        (features.value_rank_approx, 0),
        (dashboard.report_sample, 0),
        (trusted.dedup_latest, 1),
        (features.moving_average_7, 1),
        (features.lag_features, 1),
        (features.global_value_rank, 1),
        (features.forecast_feature_rollout, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_no_unnecessary_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_hot_keys_are_reduced_before_shuffle(plan_of):
    assert "partial_min" in plan_of(trusted.dedup_first)
    assert re.search(
        r"dense_rank\(.*\), 7, Partial", plan_of(features.forecast_feature_rollout)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(quality.quality_discard_log)
    assert "GreaterThanOrEqual(ano,2020)" in plan and "observacao" not in plan


def test_quarter_filter_uses_partition_pruning(plan_of):
    filters = re.search(
        "PartitionFilters: (.*)", plan_of(trusted.partition_pruned_read)
    )[1]
    assert re.search(r"ano#\d+ = 2024.*mes#\d+ >= 10.*mes#\d+ <= 12", filters)


@pytest.mark.parametrize("query", [raw.raw_union_by_name, raw.raw_file_inventory])
def test_each_json_file_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [trusted.normalize_strings, features.moving_average_7, features.value_rank_approx],
)
@pytest.mark.usefixtures("as_if_huge")
def test_plan_has_no_interpreted_lambda_functions(plan_of, query):
    assert "lambdafunction" not in plan_of(query)


@pytest.mark.usefixtures("as_if_huge")
def test_features_are_computed_once_when_ranks_are_too_large_to_broadcast(
    spark, awkward_dir
):
    plan = get_physical_plan(
        build_feature_rows(read_feed(spark, awkward_dir, "trusted_series"))
    )
    assert count_plan_nodes(plan, "SortMergeJoin") == 1 and plan.count("avg(valor") == 1
    assert "SinglePartition" not in plan
