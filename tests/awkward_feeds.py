"""Small test feeds with a high density of edge cases.

All data is synthetic, including the deliberately corrupted files. Each feed is skewed, with a
third of its rows on one key. Values have low cardinality, so ties and duplicates are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN
from varvelake.sources.feeds import FEED_SCHEMAS, feed_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOADS = [
    datetime(2024, 3, 10, 2, 30),  # Nonexistent local time in New York (DST gap).
    datetime(2024, 12, 31, 23, 59, 59, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 6, 1, 15),
]
BAD_DATES = [
    "",
    "31/12/2023",
    "2023-02-30",
    "0000-01-01",
    "2024-1-5",
    " 2024-01-05",
    "2024",
]
CATEGORIES = [
    "eletrônicos",
    " ELETRÔNICOS\u00a0",
    "casa e jardim",
    "d'água 4k",
    "  ",
    "e\u0301x",
]
REGIONS = ["sul", "\tSul\u2003", "não informada", "", "\x1cnorte\n", "📦", None]


def _random_date_string(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(BAD_DATES)
    day = f"{rng.choice(['2023-02', '2024-12', '2025-01'])}-{rng.randint(1, 12):02d}"
    return day + rng.choice(["", "", "T08:00:00", " 23:59:59"])


def _random_entity_id(rng: random.Random) -> int:
    return (
        7 if rng.random() < 1 / 3 else rng.choice([*range(1, 30), 2**53 + 1, 2**53 + 2])
    )


def _random_order_key(rng: random.Random) -> str:
    return (
        "HOT" if rng.random() < 1 / 3 else rng.choice("Pp") + str(rng.randint(1, 120))
    )


def _generate_raw_records(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(LOADS),
            rng.choice([None, 0, -1]) if rng.random() < 0.1 else _random_entity_id(rng),
            rng.choice(
                [None, NAN, -1.5, 0.0, -0.0, 5.0, 5.0, *[rng.randint(1, 999) / 8] * 9]
            ),
            None if rng.random() < 0.03 else _random_date_string(rng),
            rng.choice(["api", "API", "", None]),
            rng.choice([None, 'a "b"\r\n\\c\u2028📦']),
        )
        for _ in range(600)
    ]
    rows += [
        (LOADS[0], 0, -1.0, "n/d", None, None),
        (LOADS[0], -1, NAN, "n/d", None, None),
        (LOADS[0], 101, 1.0, "2022-05-05", None, None),
        (LOADS[0], 101, INF, "2022-05-06", None, None),
        (LOADS[0], 102, 1.0, "2021-05-05", None, None),
        (LOADS[0], 102, 1.0, "2021-05-06", None, None),
        (LOADS[4], 102, -INF, "2021-05-06", None, None),
        (LOADS[4], 103, 2.0, "n/d", None, "long " * 5_000),
    ]
    mostly_invalid = [
        (102, None, "2021-05-05"),
        (104, 3.0, "2021-05-05"),
        (104, -3.0, "n/d"),
    ]
    rows += [(datetime(2026, 2, 1), *record, None, None) for record in mostly_invalid]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_raw_orders(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(LOADS),
            None if rng.random() < 0.05 else _random_order_key(rng),
            rng.choice([None, 2019, 2026, 2020, *[2024] * 5, 2025]),
            rng.choice([None, 0, 13, *[1, 10, 12] * 4]),
            rng.choice([*CATEGORIES, None]),
            rng.choice(REGIONS),
            rng.choice([None, NAN, -2.0, 0.0, *[rng.randint(1, 99) / 4] * 8]),
            rng.choice([None, 1, 1, 1, 1, 2, 3, 4, 99, 2**40]),
        )
        for _ in range(500)
    ]
    # Loads with a discard rate of exactly 30% and above 30%, plus one with no in-scope rows.
    for day, null_count in [(1, 3), (2, 4)]:
        amounts = [None] * null_count + [1.0] * (10 - null_count)
        rows += [
            (datetime(2025, 7, day), f"L{index}", 2024, 11, "x", None, amount, 2)
            for index, amount in enumerate(amounts)
        ]
    rows.append((datetime(2025, 7, 3), "old", 1999, 1, "x", None, 1.0, None))
    return [(row_id, *row, None) for row_id, row in enumerate(rows)]


def _generate_loose_orders(rng: random.Random) -> list[tuple]:
    years = [
        None,
        NAN,
        INF,
        1e12,
        2019.5,
        2019.6,
        2020.0,
        2022.5,
        2023.5,
        2025.0,
        2025.25,
        2025.5,
    ]
    months = [
        "3",
        "03",
        " 3 ",
        "2.5",
        "-2.5",
        "0.5",
        "12.5",
        "1e1",
        "3000000000",
        "mar",
        "\t3",
    ]
    amounts = [
        "+12.50",
        "1.250e+01",
        ".5",
        "5.",
        "-0",
        "-1",
        "12,50",
        "1d",
        "0x10",
        "1e999",
        "٣",
    ]
    special_values = [None, "", "NaN", "Infinity", "3\n"]
    return [
        (
            row_id,
            rng.choice(["A", "", None]),
            rng.choice(years),
            rng.choice(months + special_values),
            rng.choice(["x", " ", None]),
            rng.choice(REGIONS),
            rng.choice(amounts + special_values),
        )
        for row_id in range(300)
    ]


def _generate_raw_products(rng: random.Random) -> list[tuple]:
    texts = [None, "", "Z", "a", "～", "📦"]
    keys = [None, 1, 1, 2, 3, 2**40]
    timestamps = [None, LOADS[1]]
    rows = [
        (rng.choice(keys), *rng.choices(texts, k=2), rng.choice(timestamps))
        for _ in range(60)
    ]
    return [*rows, (4, None, None, None)]


def _generate_trusted_series(rng: random.Random) -> list[tuple]:
    def random_amount() -> float:
        return (
            rng.choice([NAN, 0.0, 900.0])
            if rng.random() < 0.08
            else round(rng.gauss(50, 5), 2)
        )

    rows = [
        (_random_entity_id(rng), random_amount(), _random_date_string(rng))
        for _ in range(700)
    ]
    rows += [(200, 9.9, "2024-12-01")] * 40 + [
        (201, 1.0, "2025-01-01"),
        (202, NAN, "2022-01-01"),
    ]
    # Each clipping iteration exposes another outlier in these series, one of which is a hot key.
    rows += [(203, 10.0**power, "") for power in range(25)] + [(203, 1.0, "")] * 40
    rows += [(204, 10.0**power, "") for power in range(22)]
    rng.shuffle(rows)
    return [(record_id, *row) for record_id, row in enumerate(rows)]


def _generate_record_files(rng: random.Random) -> dict[str, str]:
    def random_record() -> dict[str, object]:
        fields = {
            "id": rng.choice(
                [
                    _random_entity_id(rng),
                    str(_random_entity_id(rng)),
                    3.0,
                    3.5,
                    None,
                    True,
                    "x",
                ]
            ),
            "valor": rng.choice([1.5, 2, "2.50", "1e2", "n/d", -1, None, [1]]),
            "origem": rng.choice(["api", None]),
            "meta": {"id": 5},
            "ID": 9,
        }
        return {
            "data": _random_date_string(rng),
            **dict(rng.sample(sorted(fields.items()), 4)),
        }

    files = {
        f"dataset_202401{day:02d}_120000.json": json.dumps(
            [random_record() for _ in range(30)], indent=2
        )
        for day in range(1, 9)
    }
    valid = '[{"id": 1, "valor": 1, "data": "9999"}]'
    malformed = [
        "",
        valid[:-1],
        valid + "]",
        valid + valid,
        valid[1:-1],
        "[1]",
        "[null]",
        "null",
    ]
    malformed += [
        "<html></html>",
        "[{'id': 1}]",
        '[{"id": 1}, []]',
        '[{"data": "\\x"}]',
    ]
    return {
        **files,
        **{
            f"broken{index}_20240230_120000.json": text
            for index, text in enumerate(malformed)
        },
        "empty_20240101_246000.json": " [ ] \n",
        "blank record.json": "[{}]",
        "dataset_20240109_120000.json": files["dataset_20240108_120000.json"],
        "dataset_20240110_120000.json.tmp": valid,
        "old/dataset_20240111_120000.json": valid,
        "UPPER.JSON": valid,
    }


def _generate_order_files(rng: random.Random) -> dict[str, str]:
    def random_order(index: int) -> dict[str, object]:
        fields = {
            "id_pedido": "HOT" if rng.random() < 0.1 else f"V{index}",
            "ano": rng.choice([2024, "2025"]),
            "mes": rng.choice([3, "03", 12.0]),
            "categoria": rng.choice(CATEGORIES),
            "valor": rng.choice([None, *[0, 12.5, "7.25"] * 4]),
            **({"regiao": rng.choice(REGIONS)} if index >= 20 else {}),
            **({"canal": rng.choice(["loja", " Site"])} if index >= 60 else {}),
        }
        return dict(rng.sample(list(fields.items()), len(fields)))

    files = {
        f"vendas_2024010{day}_120000.json": json.dumps(
            [random_order(20 * day + n) for n in range(20)]
        )
        for day in range(6)
    }
    return {
        **files,
        "a repeat.json": files["vendas_20240103_120000.json"],
        "empty.json": "[]",
        "out of scope.json": '[{"ano": 2019, "mes": "x", "valor": -1}, {"ano": null}]',
        "cut off.json.tmp": '[{"id_pedido":',
    }


CSV_FILES = {
    "plain.csv": 'id_pedido,ano,mes,categoria,regiao,valor\nA,2024,03,x,sul,1.5\nB,x,3.5,,"",1e\n',
    "2024/01/reordered.csv": (
        '\ufeffvalor,"categoria",id_pedido,ano,mes,extra\r\n\r\n'
        '2,"a,""b""\r\n\r\nc", C ,2024,1,\\\r\n3,5" disk,D,2024,1,\r\n\r\n'
    ),
    "2024/01/ragged.csv": "\nid_pedido,ano,Mes\nE,2024\nF,2024,1,2\n,,\nG,9999999999,1",
    "2024/header only.csv": "id_pedido,ano\n",
    "2024/empty.csv": "",
    "long.csv": 'id_pedido,categoria\nH,"' + 'a""\n' * 50_000 + '"\n',
    "plain.csv.bak": "id_pedido\nZ\n",
}


def write_feeds(output_dir: Path, feeds: Mapping[str, Sequence[tuple]]) -> str:
    """Write all feeds to ``output_dir``; any missing from ``feeds`` are written as empty tables."""
    for name, ddl in FEED_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        rows = [dict(zip(schema.names, row)) for row in feeds.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), feed_path(str(output_dir), name)
        )
    return str(output_dir)


def write_edge_case_feeds(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_feeds(
        output_dir,
        {
            "raw_records": _generate_raw_records(rng),
            "raw_orders": _generate_raw_orders(rng),
            "loose_orders": _generate_loose_orders(rng),
            "raw_products": _generate_raw_products(rng),
            "trusted_series": _generate_trusted_series(rng),
            "record_files": list(_generate_record_files(rng).items()),
            "order_files": list(_generate_order_files(rng).items()),
            "csv_files": list(CSV_FILES.items()),
        },
    )
