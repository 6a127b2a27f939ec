"""Reference SQL for the plans in ``plans.csv_input``."""

from shardmill.plans.shared_sql import CLEAN_COLUMNS, FIELDS, VALUE_COLUMNS

_FIELD_NAMES = FIELDS.split(", ")


def _split_fields(text: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f))"""


_HEADERS = f"""(
    SELECT file_name, min(line_no) AS header_no, count(*) - 1 AS data_lines,
           list_transform({_split_fields("ltrim(arg_min(line_text, line_no), chr(65279))")},
                          lambda name: lower(trim(name, ' '))) AS names
    FROM csv_lines GROUP BY file_name)"""

_DATA_LINES = f"""(
    SELECT *, if(line_text = '', [], {_split_fields("line_text")}) AS fields
    FROM csv_lines JOIN {_HEADERS} USING (file_name)
    WHERE line_no > header_no AND list_has_all(names, {_FIELD_NAMES}))"""

CSV_FILES = f"(SELECT file_name AS source_shard, list_has_all(names, {_FIELD_NAMES}) AS usable, * FROM {_HEADERS})"

CSV_TEXT_SCAN = f"""
SELECT file_name AS source_shard,
       {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in _FIELD_NAMES)}
FROM {_DATA_LINES} WHERE len(fields) = len(names)
"""

CSV_SKIPPED_LINES = f"""
SELECT file_name, line_no, line_text, len(fields)::INT AS fields_found, len(names)::INT AS fields_expected,
       CASE WHEN line_text = '' THEN 'empty' WHEN len(fields) < len(names) THEN 'too_few' ELSE 'too_many' END
           AS reason
FROM {_DATA_LINES} WHERE len(fields) <> len(names)
"""

CSV_HEADER_DRIFT = f"""
SELECT file_name, usable,
       coalesce(array_to_string([name FOR name IN {_FIELD_NAMES} IF name NOT IN names], ','), '') AS missing,
       len([name FOR name IN names IF name <> '' AND name NOT IN {_FIELD_NAMES}])::INT AS extra_columns,
       list_filter(names, lambda name, i: name IN {_FIELD_NAMES} AND list_position(names, name) = i)
           <> [name FOR name IN {_FIELD_NAMES} IF name IN names] AS reordered,
       data_lines
FROM {CSV_FILES}
"""

EXPORT_STORE_AS_SHARDS = f"""
SELECT DISTINCT ON (source_shard, order_id) source_shard, {CLEAN_COLUMNS}
FROM (
    SELECT * REPLACE (trim(order_id, ' ') AS order_id, nullif(region, '') AS region,
                      nullif(category, '') AS category, nullif(customer, '') AS customer)
    FROM stored_orders
) ORDER BY {VALUE_COLUMNS}
"""
