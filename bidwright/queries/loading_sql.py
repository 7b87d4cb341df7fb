"""DuckDB reference SQL for the queries in `loading`."""

from bidwright.queries.inputs_sql import (
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    expand_template,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_STANDARD_COLUMNS = f"date, {STRING_COLUMNS}, {NUMERIC_COLUMNS}"
_STANDARD_COLUMNS_ARRAY = f"""[{expand_template(_STANDARD_COLUMNS, "'$'")}]"""


def _fields(line: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({line}, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN list_transform(
        regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def _parse_finite_double(expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite(try_cast({expr} AS DOUBLE))
    THEN try_cast({expr} AS DOUBLE) END"""


def _parse_date(expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
    THEN try_cast({expr} AS DATE) END"""


_RECORDS_CTE = f"""
first_lines AS (
    SELECT file_name, min(line_no) FILTER (text <> '') AS header_no,
        arg_min(text, line_no) FILTER (text <> '') AS header
    FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279), '') AS text FROM export_lines)
    GROUP BY file_name),
headers AS (SELECT file_name, header_no, {_fields("header")} AS names FROM first_lines),
records AS (
    SELECT file_name, line_no, line_text, names, {_fields("line_text")} AS fields,
        coalesce(len(fields) <= len(names), false) AS accepted
    FROM export_lines JOIN headers USING (file_name)
    WHERE line_no > header_no AND line_text <> '')"""

_FIELD_BY_NAME_TEMPLATE = (
    "CASE WHEN accepted THEN nullif(fields[list_position(names, '$')], '') END AS $"
)
_MAPPED_FIELDS_CTE = f"""{_RECORDS_CTE},
bound AS (SELECT file_name, line_no, accepted, {expand_template(_STANDARD_COLUMNS, _FIELD_BY_NAME_TEMPLATE)} FROM records)"""

TYPED_CTE = f"""{_MAPPED_FIELDS_CTE},
typed AS (
    SELECT * REPLACE ({_parse_date("date")} AS date, {expand_template(NUMERIC_COLUMNS, _parse_finite_double("$") + " AS $")})
    FROM bound)"""

FILE_PREVIEWS = f"""
WITH {_RECORDS_CTE},
numbered AS (
    SELECT file_name, line_text, count(*) OVER (PARTITION BY file_name) AS n_rows,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM records WHERE accepted QUALIFY record_no <= 5)
SELECT file_name, coalesce(record_no, 0)::INT AS record_no, line_text,
    coalesce(n_rows, 0) AS n_rows, coalesce(len(names), 0)::INT AS n_columns,
    array_to_string(names, '|') AS column_names
FROM headers LEFT JOIN numbered USING (file_name)
"""

HEADER_CHECKS = f"""
WITH {_RECORDS_CTE},
compared AS (
    SELECT file_name, coalesce(names, []) AS found,
        list_filter({_STANDARD_COLUMNS_ARRAY}, lambda name: NOT list_contains(found, name)) AS missing,
        list_filter(found, lambda name, i: name <> '' AND list_position(found, name) = i
            AND NOT list_contains({_STANDARD_COLUMNS_ARRAY}, name)) AS extra
    FROM headers)
SELECT file_name, len(missing) = 0 AS is_valid, len(missing)::INT AS n_missing,
    nullif(array_to_string(missing, '|'), '') AS missing_columns,
    nullif(array_to_string(extra, '|'), '') AS extra_columns
FROM compared
"""

INFERRED_SCHEMAS = f"""
WITH {_RECORDS_CTE},
header_columns AS (
    SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM records WHERE accepted)
SELECT file_name, column_no::INT AS column_no, column_name, count(cell) AS n_values,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
            AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and({_parse_finite_double("cell")} IS NOT NULL) THEN 'double'
        ELSE 'string' END AS inferred_type,
    CASE WHEN column_name = 'date' THEN 'time'
        WHEN column_name IN ('value_per_click', 'roas_calc') THEN 'label'
        WHEN inferred_type = 'string' OR column_name IN ('market', 'channel', 'device',
            'match_type', 'query_theme', 'product_category', 'season_flag', 'experiment_group')
            THEN 'categorical'
        ELSE 'numeric' END AS role
FROM header_columns LEFT JOIN (FROM cells WHERE cell <> '') USING (file_name, column_no)
GROUP BY file_name, header_columns.column_no, column_name
"""

_COERCED_COLUMNS = "impressions, clicks, cost, conversions, revenue, bid_old"
_COERCE_NUMBER_TEMPLATE = f"""
    CASE WHEN regexp_full_match($, '(?i){_DECIMAL_PATTERN}| *[+-]?inf(inity)? *')
    THEN try_cast(trim($) AS DOUBLE) END AS $"""

COERCED_NUMBERS = f"""
WITH {_MAPPED_FIELDS_CTE},
numbers AS (SELECT file_name, line_no, {expand_template(_COERCED_COLUMNS, _COERCE_NUMBER_TEMPLATE)} FROM bound WHERE accepted)
SELECT file_name, line_no, {expand_template(_COERCED_COLUMNS, "coalesce(numbers.$, 0) AS $")},
    {expand_template(_COERCED_COLUMNS, "(numbers.$ IS NULL)::INT", " + ")} AS n_replaced
FROM numbers
"""

LOADED_RECORDS = f"""
WITH {TYPED_CTE}
SELECT file_name, line_no, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS status,
    {_STANDARD_COLUMNS}
FROM typed
"""

_ALIASED_FIELD_TEMPLATE = "nullif(fields[list_position(feeds, '$')], '')"

ADAPTED_RECORDS = f"""
WITH {_RECORDS_CTE},
layouts AS (
    SELECT file_name, list(coalesce(standard_name, header_name) ORDER BY column_no) AS feeds,
        list(coalesce(divisor, 1) ORDER BY column_no) AS divisors
    FROM (
        SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS header_name
        FROM headers)
    LEFT JOIN header_aliases USING (header_name)
    GROUP BY file_name HAVING count(standard_name) > 0)
SELECT file_name, line_no, {expand_template("date", _parse_date(_ALIASED_FIELD_TEMPLATE) + " AS $")},
    {expand_template("market, channel, device, campaign, ad_group", _ALIASED_FIELD_TEMPLATE + " AS $")},
    {expand_template(_COERCED_COLUMNS, _parse_finite_double(_ALIASED_FIELD_TEMPLATE) + " / divisors[list_position(feeds, '$')] AS $")}
FROM records JOIN layouts USING (file_name) WHERE accepted
"""
