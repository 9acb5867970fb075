"""Check that the README's Python examples run as written."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

from tests.support import assert_rows_equal, write_files

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_produce_expected_output(spark, lake):
    # Synthetic meter readings; the last one corrects the previous reading.
    header = "meter,day,site,litres\n"
    files = {
        "2025/a.csv": f"{header}1,2025-01-01,north,4\n2,2024-12-31,south,9\n1,2025-01-02,north,0\n",
        "2025/b.csv": f"{header}1,2025-01-02,north,6\n",
    }
    write_files(Path(lake.raw), files)
    namespace = {"spark": spark, "lake": lake}
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    ):
        exec(example, namespace)

    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    assert_rows_equal(
        namespace["series"].select("day", "litres"),
        [(first_day, 4.0), (second_day, 6.0)],
    )
    assert_rows_equal(
        spark.read.parquet(lake.features), [(1, second_day, 6.0, 5.0, 2, 4.0, None)]
    )
