"""SQL fragments shared by multiple queries."""

from __future__ import annotations

DAY = r"""CASE WHEN regexp_matches(data, '^\d{4}-\d\d-\d\d') AND data NOT LIKE '0000%'
    THEN try_cast(left(data, 10) AS DATE) END"""

VALID_AMOUNT = "coalesce(valor >= 0 AND NOT isnan(valor), false)"
AMOUNT_OR_NULL = "CASE WHEN NOT isnan(valor) THEN valor END"
NEWEST_FIRST = "data DESC NULLS LAST, loaded_at DESC, row_id DESC"


def number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def try_cast_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN ({number(expr)}) % 1 = 0 THEN try_cast({expr} AS {sql_type}) END"


def percent(numerator: str, denominator: str) -> str:
    return f"round_even(({numerator}) * 10000 / nullif({denominator}, 0), 0) / 100"


def _strip_whitespace(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
CATEGORY = f"""CASE WHEN categoria IS NOT NULL THEN coalesce(array_to_string(list_transform(
    regexp_extract_all({_strip_whitespace("categoria")}, '[{_CASED}]+|[^{_CASED}]+'),
    lambda run: upper(run[1]) || lower(run[2:])), ''), '') END"""
REGION = "upper({})".format(_strip_whitespace("coalesce(regiao, 'Não informada')"))


def clean_orders(where: str = "true") -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM raw_orders
        WHERE ano BETWEEN 2020 AND 2025 AND id_pedido IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY loaded_at, row_id) = 1
    ) WHERE mes BETWEEN 1 AND 12 AND categoria IS NOT NULL AND {VALID_AMOUNT}"""


TRUSTED_ORDERS = f"""
    SELECT * REPLACE ({CATEGORY} AS categoria, {REGION} AS regiao) FROM ({clean_orders()})"""

# Orders in the business years, tagged with the cleaning step that discards them (null if kept).
AUDITED_ORDERS = f"""
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY id_pedido ORDER BY loaded_at, row_id) > 1 THEN 1
        WHEN categoria IS NULL THEN 2
        WHEN NOT {VALID_AMOUNT} THEN 3 END AS step
    FROM raw_orders WHERE ano BETWEEN 2020 AND 2025"""


def latest_records(where: str = "true") -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM raw_records WHERE id IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
    ) WHERE {VALID_AMOUNT}"""


DATED_RECORDS = f"SELECT * REPLACE ({DAY} AS data) FROM raw_records"


def history(where: str = "true") -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM ({DATED_RECORDS}) WHERE id > 0 AND data IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY id, data ORDER BY loaded_at DESC, row_id DESC) = 1
    ) WHERE {VALID_AMOUNT}"""


HISTORY = f"SELECT id, data, valor FROM ({history()})"

FACTS = f"SELECT record_id, id, valor, {DAY} AS data FROM trusted_series"
SERIES_WITH_DAY = f"SELECT *, {DAY} AS day FROM trusted_series"

# These expressions require a window named ``series``.
MOVING_AVERAGE = "avg(valor) OVER (series ROWS 6 PRECEDING) AS media_movel_7d"
LAGS = "lag(valor, 1) OVER series AS lag_1d, lag(valor, 7) OVER series AS lag_7d"

TOP_LEVEL_JSON = "file_path LIKE '%.json' AND file_path NOT LIKE '%/%'"
LOAD_TIME = r"""
    try_strptime(regexp_extract(file_path, '(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')"""


def select_json_files(folder: str) -> str:
    """Build SQL selecting a packed folder's valid top-level JSON files and their ``records``."""
    return f"""
    SELECT file_path, json_extract(document, '$[*]') AS records FROM (
        SELECT file_path, try_cast(file_text AS JSON) AS document
        FROM {folder} WHERE {TOP_LEVEL_JSON}
    ) WHERE json_type(document) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(document, '$[*]'))"""


def select_json_records(folder: str) -> str:
    return f"""
    SELECT file_path, generate_subscripts(records, 1)::INT AS record_position,
        unnest(records) AS record
    FROM ({select_json_files(folder)})"""


FILE_RECORDS = f"""
    SELECT file_path, record_position, {LOAD_TIME} AS loaded_at,
        {try_cast_integer("(record ->> 'id')", "BIGINT")} AS id,
        {number("(record ->> 'valor')")} AS valor,
        record ->> 'data' AS data, record ->> 'origem' AS origem,
        record ->> 'observacao' AS observacao
    FROM ({select_json_records("record_files")})"""

FILE_ORDERS = f"""
    SELECT file_path, record_position, record ->> 'id_pedido' AS id_pedido,
        {try_cast_integer("(record ->> 'ano')", "INT")} AS ano,
        {try_cast_integer("(record ->> 'mes')", "INT")} AS mes,
        record ->> 'categoria' AS categoria, record ->> 'regiao' AS regiao,
        {number("(record ->> 'valor')")} AS valor,
        record ->> 'canal' AS canal, record ->> 'observacao' AS observacao
    FROM ({select_json_records("order_files")})"""

# CTEs over the order files: ``cleaned`` holds the retained rows and ``outcome`` the discard
# percentage, which is null if a file is malformed or the contract is violated.
AUDITED_FILES = f"""
loaded AS (
    SELECT typed.*, record ->> 'valor' AS valor_text
    FROM ({FILE_ORDERS}) AS typed
    JOIN ({select_json_records("order_files")}) USING (file_path, record_position)
    WHERE coalesce({number("(record ->> 'ano')")} BETWEEN 2020 AND 2025,
        (record ->> 'ano') IS NOT NULL)
), cleaned AS (
    SELECT * FROM loaded QUALIFY valor IS NOT NULL
        AND row_number() OVER (PARTITION BY id_pedido ORDER BY file_path, record_position) = 1
), outcome AS (
    SELECT CASE WHEN (SELECT count(*) FROM order_files WHERE {TOP_LEVEL_JSON})
            = (SELECT count(*) FROM ({select_json_files("order_files")}))
        AND NOT bool_or(id_pedido IS NULL OR categoria IS NULL OR ano IS NULL
            OR coalesce(mes, 0) NOT BETWEEN 1 AND 12 OR coalesce(valor < 0, valor_text IS NOT NULL))
        THEN {percent("count(*) - (SELECT count(*) FROM cleaned)", "count(*)")} END AS discarded_pct
    FROM loaded
)"""
