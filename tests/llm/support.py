"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import support
from varvelake.llm import linking, tally, tasks

TEXT_SCHEMA = "doc_id bigint, text string"


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return support.frame(spark, rows, schema)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def limit_partition_rows(monkeypatch, max_rows: int) -> None:
    """Patch counting and verification to fail on partitions with more than ``max_rows`` rows."""

    def map_partitions_with_limit(df: DataFrame, func, schema: str) -> DataFrame:
        def check_and_apply(partition):
            if partition.num_rows > max_rows:
                raise MemoryError(f"{partition.num_rows} rows in one part")
            return func(partition)

        return tasks.map_parts(df, check_and_apply, schema)

    for module in (linking, tally):
        monkeypatch.setattr(module, "map_parts", map_partitions_with_limit)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def replace_random_words(words: Sequence[str], num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words and return the space-separated text."""
    edited_words = list(words)
    indices = random.Random(repr(seed)).sample(range(len(words)), num_edits)
    for index, word in zip(indices, random_words(num_edits, ("edit", seed))):
        edited_words[index] = word
    return " ".join(edited_words)


def brute_force_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> Mapping:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
