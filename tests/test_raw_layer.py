"""Tests for folder reads, JSON and CSV parsing, and ingestion. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    data_files,
    to_tuples,
    write_files,
)
from varvelake.errors import IngestConflictError, MalformedRawDataError, MissingInput
from varvelake.plans.ingest import (
    land_distinct_files,
    land_files,
    parse_folder,
    quarantine_rejects,
)
from varvelake.queries import raw
from varvelake.sources.csv_files import parse_csv
from varvelake.sources.feeds import feed_path, read_feed
from varvelake.sources.folders import ALL_FILES, PACKED_SCHEMA, read_folder
from varvelake.sources.json_files import profile_fields, parse_json
from varvelake.sources.parsed import get_rejects
from varvelake.sources.snapshots import JSON_LINES, PARQUET, land_loads, read_snapshots
from varvelake.sources.storage import Folder

LOAD_SCHEMA = "row_id bigint, loaded_at timestamp_ntz, valor double, text string"
FIRST = datetime(2024, 1, 2, 3, 4, 5, 678_901)
SECOND = datetime(2024, 2, 2, 15)


def packed(spark, files):
    return spark.createDataFrame(list(files.items()), PACKED_SCHEMA)


@pytest.mark.parametrize("feed", ["record_files", "csv_files"])
def test_directory_read_matches_packed_read(spark, awkward_dir, tmp_path, feed):
    files_df = read_folder(spark, feed_path(awkward_dir, feed), ALL_FILES)
    directory = write_files(tmp_path / "raw 100% + é", dict(to_tuples(files_df)))
    assert_rows_equal(read_folder(spark, directory, ALL_FILES), files_df)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*.json", ["a.json", "vendas_1.json"]),
        ("vendas_?.json", ["vendas_1.json"]),
        ("**/*.json", ["a.json", "old/deep/b.json", "vendas_1.json"]),
        ("old/*/*", ["old/deep/b.json"]),
    ],
)
def test_read_folder_filters_by_glob_pattern(spark, tmp_path, pattern, expected):
    names = ["a.json", "a.json.tmp", "axjson", "vendas_1.json", "old/deep/b.json"]
    files_df = read_folder(
        spark, write_files(tmp_path, dict.fromkeys(names, "[]")), pattern
    )
    assert sorted(row.file_path for row in files_df.collect()) == expected


def test_hidden_files_raise_error_listing_their_paths(spark, tmp_path):
    names = ["a.json", "_b.json", ".c.json", "_SUCCESS", "old/_hidden/deep/d.json"]
    folder = write_files(tmp_path / "raw", dict.fromkeys(names, "[]"))
    with pytest.raises(
        MalformedRawDataError, match=r"cannot read \.c.json, _b.json in "
    ):
        read_folder(spark, folder)
    with pytest.raises(
        MalformedRawDataError, match="cannot read old/_hidden/deep/d.json in "
    ):
        read_folder(spark, folder, "**/d.json")
    assert_rows_equal(read_folder(spark, folder, "a*.json"), [("a.json", "[]")])


def test_missing_raw_files_raise_error(spark, tmp_path):
    with pytest.raises(MissingInput, match="does not exist"):
        read_folder(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInput, match=r"matches '\*.json'"):
        read_folder(spark, write_files(tmp_path, {"a.csv": "x"}))
    with pytest.raises(MissingInput, match="no snapshot"):
        read_snapshots(spark, str(tmp_path), "dataset", LOAD_SCHEMA)


def test_malformed_json_files_yield_no_records_and_are_quarantined(spark, tmp_path):
    malformed = ['[{"id": 1}, {"id"', '[{"id": 1},]', '[{"id": NaN}]', '[{"id": 01}]']
    malformed += [
        "[{}] x",
        "[],[]",
        '[{"id":1}],[]]} junk',
        '[{"id":1}],[]],"seal":0} junk',
    ]
    files = {f"{index}.json": text for index, text in enumerate(malformed)}
    parsed_df = parse_json(
        packed(spark, {**files, "good.json": '[{"b": 2, "id": 1}, {}]'}), ["id"]
    )
    rejects_path = str(tmp_path / "rejects")
    records_df = quarantine_rejects(parsed_df, rejects_path)
    assert_rows_equal(records_df, [("good.json", 1, "1"), ("good.json", 2, None)])
    assert {row.file_path for row in spark.read.parquet(rejects_path).collect()} == set(
        files
    )
    with pytest.raises(MalformedRawDataError, match="8 raw files"):
        quarantine_rejects(parsed_df, rejects_path, tolerate=False)


def test_field_profile_counts_duplicate_field_once_per_record(spark):
    profile_df = profile_fields(
        packed(spark, {"a.json": '[{"x": 1, "x": 2, "y": {"z": 1, "z": 2}}]'})
    )
    counts_df = profile_df.drop("first_file", "last_file")
    assert_rows_equal(counts_df, [("x", "number", 1, 1), ("y", "object", 1, 1)])


def _parse_with_python(files):
    def parse_int(text):
        return int(text) if re.fullmatch(r"-?\d{1,9}", text or "") else None

    def parse_float(text):
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None

    csv.field_size_limit(10**7)
    orders, rejects = [], []
    for path, text in files:
        rows = list(
            filter(None, csv.reader(io.StringIO(text.lstrip("\N{BOM}"), newline="")))
        )
        for position, row in enumerate(
            rows[1:] if path.endswith(".csv") else [], start=1
        ):
            get_field = {name: value or None for name, value in zip(rows[0], row)}.get
            if len(row) == len(rows[0]):
                period = parse_int(get_field("ano")), parse_int(get_field("mes"))
                names = get_field("categoria"), get_field("regiao")
                orders.append(
                    (
                        path,
                        get_field("id_pedido"),
                        *period,
                        *names,
                        parse_float(get_field("valor")),
                    )
                )
            else:
                reason = (
                    "too few fields" if len(row) < len(rows[0]) else "too many fields"
                )
                rejects.append((path, reason, position))
    return orders, rejects


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_csv_parsing_matches_python_csv_module(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders, rejects = _parse_with_python(
        to_tuples(read_feed(spark, data_dir, "csv_files"))
    )
    assert orders and rejects
    assert_rows_equal(raw.raw_csv_scan(spark, data_dir), orders)
    assert_rows_equal(
        raw.raw_csv_rejects(spark, data_dir).drop("rejected_text"), rejects
    )


def test_csv_parsing_across_file_splits_matches_whole_file_parsing(
    spark, awkward_dir, tmp_path, configure
):
    long_field = '"a\n\n' + 'long, ""b""\n' * 40 + '"'
    records = [f"1,{long_field}", '2,5" disk', '"3\r\n","\n,"', "", "4,x,y"] * 5
    short_files_df = read_feed(spark, awkward_dir, "csv_files").filter(
        "length(file_text) < 999"
    )
    files = dict(to_tuples(short_files_df))
    files["large 100% + é.csv"] = "\r\n".join(
        ["\n" * 300, "mes,regiao", *records, '5,"cut', "6,z"]
    )
    files["empty.csv"] = ""
    whole_files_df = packed(spark, files).filter("file_path LIKE '%.csv'")
    expected = to_tuples(parse_csv(whole_files_df, ["mes", "regiao"]))
    configure("spark.sql.files.maxPartitionBytes", 200)
    directory = write_files(tmp_path, files)
    assert_rows_equal(
        parse_folder(spark, directory, "**/*.csv", ["mes", "regiao"]), expected
    )


def test_csv_records_with_malformed_quoting_are_rejected_with_raw_text(spark):
    parsed_df = parse_csv(packed(spark, {"a.csv": 'x,y\n"a"b,1\n2,"cut off'}), ["x"])
    assert_rows_equal(
        get_rejects(parsed_df),
        [
            ("a.csv", "broken quoting", 1, '"a"b,1'),
            ("a.csv", "broken quoting", 2, '2,"cut off'),
        ],
    )


@pytest.mark.parametrize("first_format", [JSON_LINES, PARQUET])
def test_snapshot_ingestion_is_lossless_append_only_and_idempotent(
    spark, lake, first_format
):
    rows = [(1, FIRST, NAN, ""), (2, FIRST, -INF, " a\r\n📦"), (3, SECOND, None, None)]
    loads_df = spark.createDataFrame(rows, LOAD_SCHEMA)
    assert (
        land_loads(loads_df.filter("row_id < 3"), lake.raw, "my set", first_format) == 2
    )
    initial_files = data_files(lake.raw)

    assert land_loads(loads_df, lake.raw, "my set") == 1
    assert land_loads(loads_df, lake.raw, "my set") == 0
    assert initial_files.items() <= data_files(lake.raw).items()
    snapshot_names = ["my set_20240102_030405"] * 2 + ["my set_20240202_150000"]
    landed_df = read_snapshots(spark, lake.raw, "my set", LOAD_SCHEMA)
    assert_rows_equal(
        landed_df, [(*row, name) for row, name in zip(rows, snapshot_names)]
    )


@pytest.mark.parametrize(
    "again",
    [
        [(2, FIRST.replace(microsecond=900_000), 2.0, "b")],
        [(1, FIRST, 1.0, "a"), (1, FIRST, 1.0, "a")],
        [(1, FIRST, 1.0, "changed")],
    ],
    ids=["same second", "second part", "other value"],
)
def test_conflicting_rows_for_existing_snapshot_abort_ingestion(spark, lake, again):
    land_loads(
        spark.createDataFrame([(1, FIRST, 1.0, "a")], LOAD_SCHEMA), lake.raw, "dataset"
    )
    landed_files = data_files(lake.raw)
    new_rows = [*again, (3, SECOND, 3.0, "c")]
    with pytest.raises(IngestConflictError, match="landed for 20240102_030405;"):
        land_loads(spark.createDataFrame(new_rows, LOAD_SCHEMA), lake.raw, "dataset")
    assert data_files(lake.raw) == landed_files


def test_land_files_deduplicates_by_path_and_rejects_changed_content(spark, tmp_path):
    raw_folder = str(tmp_path / "raw.parquet")
    land_files(packed(spark, {"a.json": "[]"}), raw_folder)
    land_files(packed(spark, {"a.json": "[]", "b.json": "[]"}), raw_folder)
    with pytest.raises(IngestConflictError, match="another a.json"):
        land_files(packed(spark, {"a.json": "[ ]", "c.json": "[]"}), raw_folder)
    assert_rows_equal(
        read_folder(spark, raw_folder), [("a.json", "[]"), ("b.json", "[]")]
    )


def test_interrupted_ingestion_completes_on_retry(spark, lake, monkeypatch):
    loads_df = spark.createDataFrame(
        [(1, FIRST, 1.0, "a"), (2, SECOND, 2.0, "b")], LOAD_SCHEMA
    )
    original_rename = Folder.rename

    def rename_then_fail(folder, source, target):
        original_rename(folder, source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_then_fail)
        land_loads(loads_df, lake.raw, "dataset")
    assert read_snapshots(spark, lake.raw, "dataset", LOAD_SCHEMA).count() == 1
    assert land_loads(loads_df, lake.raw, "dataset") == 1
    assert_rows_equal(
        read_snapshots(spark, lake.raw, "dataset", LOAD_SCHEMA).drop("snapshot"),
        loads_df,
    )


def test_load_with_many_partitions_does_not_create_small_files(spark, lake):
    loads_df = spark.range(0, 400, numPartitions=20).selectExpr(
        "id", "make_timestamp_ntz(1969, 12, 31, 23, 59, 58.5 + id % 2) AS loaded_at"
    )
    assert land_loads(loads_df, lake.raw, "dataset") == 400
    snapshots = sorted(name.partition("/")[0] for name in data_files(lake.raw))
    assert snapshots == [
        "dataset_19691231_235958.jsonl",
        "dataset_19691231_235959.jsonl",
    ]
    assert_rows_equal(
        read_snapshots(spark, lake.raw, "dataset", loads_df.schema).drop("snapshot"),
        loads_df,
    )


def test_loads_around_dst_transitions_get_separate_snapshots(spark, lake, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (2, 3)] + [
        datetime(2024, 11, 3, 1, 30)
    ]
    loads_df = spark.createDataFrame(
        [(1, ts, 1.0, "a") for ts in timestamps], LOAD_SCHEMA
    )
    land_loads(loads_df, lake.raw, "dataset")
    landed_df = read_snapshots(spark, lake.raw, "dataset", LOAD_SCHEMA).select(
        "loaded_at", "snapshot"
    )
    assert_rows_equal(
        landed_df, [(ts, f"dataset_{ts:%Y%m%d_%H%M%S}") for ts in timestamps]
    )


def test_load_timestamp_defaults_to_now_and_rejects_nulls(spark, lake):
    assert land_loads(spark.range(5), lake.raw, "dataset") == 5
    assert len(list(Path(lake.raw).glob("dataset_*.jsonl"))) == 1
    with pytest.raises(MalformedRawDataError, match="1 records have no loaded_at"):
        land_loads(
            spark.createDataFrame([(1, None, 1.0, "a")], LOAD_SCHEMA),
            lake.raw,
            "dataset",
        )


def test_land_distinct_files_deduplicates_by_content(spark, tmp_path):
    raw_folder = str(tmp_path / "raw.parquet")
    first_batch_df = packed(spark, {"b.json": "[]", "c.json": "[]", "d.json": "[ ]"})
    land_distinct_files(first_batch_df, raw_folder)
    stored_files = data_files(raw_folder)
    land_distinct_files(first_batch_df, raw_folder)
    assert data_files(raw_folder) == stored_files

    report_df = land_distinct_files(
        packed(spark, {"a.json": "[]", "e.json": ""}), raw_folder
    )
    assert_rows_equal(
        report_df, [("a.json", False, "b.json", 2), ("e.json", True, "e.json", 0)]
    )
    stored_df = read_folder(spark, raw_folder)
    assert_rows_equal(stored_df, [("b.json", "[]"), ("d.json", "[ ]"), ("e.json", "")])
