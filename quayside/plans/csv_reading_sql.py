"""DuckDB reference queries for the expected results of the jobs in ``csv_reading``."""

from quayside.plans.common_sql import (
    FILES,
    LISTING,
    cast_if_fits,
    fields,
    has_valid_folders,
    is_type_mismatch,
    narrowest_type,
    parent,
    sanitise,
    build_query,
)
from quayside.plans.feed_schemas import CALLS, READINGS


def _typed(schema: dict[str, str]) -> str:
    return ", ".join(
        f"{cast_if_fits(f'fields[{n}]', schema[name])} AS {name}"
        for n, name in enumerate(schema, 1)
    )


def _failed_columns(schema: dict[str, str]) -> str:
    list_exprs = (
        f"IF(fields[{n}] IS NOT NULL AND {name} IS NULL, ['{name}'], [])"
        for n, name in enumerate(schema, 1)
    )
    return " || ".join(list_exprs)


CSV_SPLIT_RECORDS = build_query(
    FILES, "SELECT object_id, record_no, status, fields FROM records"
)

CSV_DELIMITER_DETECTION = build_query(
    "totals AS (SELECT object_id, count(*) AS n_lines FROM csv_records WHERE line <> '' GROUP BY object_id)",
    """winners AS (
        SELECT object_id, name, len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), mark)) AS n_fields,
               count(*) AS n
        FROM csv_records,
             (VALUES (1, 'comma', ','), (2, 'semicolon', ';'), (3, 'bar', '|'), (4, 'tab', chr(9))) c(rank, name, mark)
        WHERE n_fields > 1 GROUP BY object_id, rank, name, n_fields
        QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY n DESC, n_fields DESC, rank) = 1)""",
    """SELECT object_id, coalesce(name, 'comma') AS delimiter, coalesce(n_fields, 1) AS n_columns,
              coalesce(n, n_lines) AS n_agreeing, n_lines
       FROM totals LEFT JOIN winners USING (object_id)""",
)

HEADER_SANITISE = build_query(
    FILES,
    f"""SELECT object_id, column_no, header, {sanitise("header")} AS collapsed,
               {sanitise("header", repeat="")} AS per_character, collapsed = header AS is_valid, column_name
        FROM (SELECT * REPLACE (coalesce(header, '') AS header) FROM header_columns)""",
)

CSV_SCHEMA_INFERENCE = build_query(
    FILES,
    "SELECT object_id, column_no, header, column_type, n_values FROM file_columns",
)

CSV_TYPED_SCAN = build_query(
    FILES,
    """SELECT object_id, record_no, column_no,
              IF(column_type = 'boolean', v_boolean, NULL) AS v_boolean,
              IF(column_type = 'bigint', v_bigint, NULL) AS v_bigint,
              IF(column_type = 'double', v_double, NULL) AS v_double,
              IF(column_type = 'date', v_date, NULL) AS v_date,
              IF(column_type = 'timestamp_ntz', v_timestamp_ntz, NULL) AS v_timestamp,
              IF(column_type = 'string', value, NULL) AS v_string
       FROM cells JOIN file_columns USING (object_id, column_no) WHERE value IS NOT NULL""",
)

SAMPLES = f"""
samples AS (
    SELECT object_id, column_no, header, {narrowest_type("data_no <= 100")} AS sample_type,
           count(*) FILTER (WHERE data_no <= 100) AS n_sampled
    FROM header_columns LEFT JOIN cells USING (object_id, column_no) GROUP BY object_id, column_no, header)"""

CSV_SAMPLE_SCHEMA = build_query(
    FILES,
    SAMPLES,
    f"""misfits AS (
        SELECT object_id, column_no, record_no, value
        FROM cells JOIN samples USING (object_id, column_no) WHERE {is_type_mismatch("sample_type")})""",
    """SELECT samples.*, count(record_no) AS n_misfits, min(record_no) AS first_misfit_no,
              arg_min(value, record_no) AS first_misfit
       FROM samples LEFT JOIN misfits USING (object_id, column_no) GROUP BY ALL""",
)

FAILED_CONVERSION_REPORT = build_query(
    LISTING,
    FILES,
    """faults AS (
        SELECT object_id, count(*) AS n_records, count(*) FILTER (WHERE status <> 'good') AS n_bad,
               arg_min({'status': status, 'no': record_no, 'line': line}, record_no)
                   FILTER (WHERE status <> 'good') AS fault
        FROM records GROUP BY object_id)""",
    """SELECT object_id, object_key,
              CASE WHEN header_no IS NULL THEN 'empty' WHEN header IS NULL THEN 'bad_header' ELSE fault.status END
                  AS reason,
              IF(header IS NULL, header_no, fault.no) AS first_bad_no,
              IF(header IS NULL, header_line, fault.line) AS first_bad_line,
              coalesce(n_records, 0) AS n_records, coalesce(n_bad, 0) AS n_bad
       FROM landed_csv ANTI JOIN sound USING (object_id)
       LEFT JOIN headers USING (object_id) LEFT JOIN faults USING (object_id)""",
)

_CALLS = f"""
calls AS (
    SELECT object_id, record_no, {fields("line", "','")} AS fields
    FROM lines JOIN landed USING (object_id)
    WHERE {parent("object_key")} = 'Transport/inbox' AND data_no > 0 AND fields IS NOT NULL)"""

CSV_STRING_TABLE = build_query(
    LISTING,
    FILES,
    _CALLS,
    f"""SELECT object_id, record_no, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(CALLS, 1))}
        FROM calls""",
)

CAST_TO_SCHEMA = build_query(
    LISTING,
    FILES,
    _CALLS,
    f"SELECT object_id, record_no, {_typed(CALLS)}, {_failed_columns(CALLS)} AS failed_columns FROM calls",
)

CSV_DECLARED_FORMATS = build_query(
    LISTING,
    FILES,
    f"""texts AS (
        SELECT object_id, record_no, list_transform({fields("line", "';'")}, lambda v: nullif(v, 'NULL')) AS f
        FROM lines JOIN feed_files USING (object_id) WHERE feed = 'pharmacy.dispensed' AND data_no > 0)""",
    rf"""typed AS (
        SELECT *, {{
            'script_id': {cast_if_fits("f[1]", "bigint")},
            'quantity': {cast_if_fits("f[2]", "bigint")},
            'price': CASE WHEN regexp_full_match(f[3], '-?\d{{1,8}}(,\d\d?)?')
                          THEN try_cast(replace(f[3], ',', '.') AS DECIMAL(10, 2)) END,
            'dispensed_on': CASE WHEN regexp_full_match(f[4], '\d\d/\d\d/\d{{4}}') AND f[4] NOT LIKE '%0000'
                                 THEN try_strptime(f[4], '%d/%m/%Y')::DATE END,
            'is_repeat': CASE f[5] WHEN 'Y' THEN true WHEN 'N' THEN false END,
            'product': f[6]}} AS v
        FROM texts)""",
    """checked AS (
        SELECT *, CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_record'
                       WHEN list_count(f) > list_count([v.script_id::TEXT, v.quantity::TEXT, v.price::TEXT,
                                                        v.dispensed_on::TEXT, v.is_repeat::TEXT, v.product])
                           THEN 'bad_value'
                       ELSE 'good' END AS status
        FROM typed)""",
    "SELECT object_id, record_no, status, unnest(CASE WHEN status = 'good' THEN v END) FROM checked",
)

CSV_MULTILINE_RECORDS = build_query(
    """ends AS (
        SELECT *, sum(len(string_split(line, '"')) - 1) OVER (PARTITION BY export_id ORDER BY line_no) % 2 = 0 AS is_end
        FROM export_lines)""",
    """assembled AS (
        SELECT export_id, min(line_no) AS first_line_no, count(*) AS n_lines, bool_or(is_end) AS is_closed,
               string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM (SELECT *, sum(is_end::INT) OVER (PARTITION BY export_id ORDER BY line_no) - is_end::INT AS n FROM ends)
        GROUP BY export_id, n HAVING text <> '')""",
    f"""parsed AS (
        SELECT *, {fields("text", "','")} AS fields,
               CASE WHEN NOT is_closed THEN 'unclosed' WHEN len(fields) = 4 THEN 'good' ELSE 'bad' END AS status,
               CASE WHEN status = 'good' THEN fields END AS f
        FROM assembled QUALIFY first_line_no > min(first_line_no) OVER (PARTITION BY export_id))""",
    """SELECT export_id, first_line_no, n_lines, status,
              f[1] AS note_id, f[2] AS written_at, f[3] AS author_role, f[4] AS note
       FROM parsed""",
)

CSV_TO_PARQUET = build_query(
    LISTING,
    FILES,
    f"""checked AS (
        SELECT object_id, CASE WHEN NOT regexp_matches(object_key, '[.][cC][sS][vV]$') THEN 'not_csv'
                               WHEN NOT {has_valid_folders("object_key")} THEN 'bad_path'
                               WHEN n_rows IS NULL THEN 'bad_csv' ELSE 'converted' END AS status
        FROM landed LEFT JOIN sound USING (object_id))""",
    """SELECT checked.*, n_rows, n_nulls, column_types
       FROM checked LEFT JOIN file_schemas ON checked.object_id = file_schemas.object_id AND status = 'converted'""",
)

SENSOR_READINGS = f"""
readings AS (
    SELECT object_id, record_no, {_typed(READINGS)},
           status = 'good' AND len(fields) = 5 AND len({_failed_columns(READINGS)}) = 0 AS is_usable
    FROM records JOIN feed_files USING (object_id) WHERE feed = 'sensors.readings')"""

DAILY_READINGS = build_query(
    LISTING,
    FILES,
    SENSOR_READINGS,
    """SELECT measured_at::DATE AS day, count(*) AS n_rows, count(DISTINCT object_id) AS n_source_files,
              count(DISTINCT sensor_id) AS n_sensors, min(reading) AS min_reading, max(reading) AS max_reading
       FROM readings WHERE is_usable GROUP BY day""",
)

STREAM_FOLDER_APPEND = build_query(
    LISTING,
    FILES,
    SENSOR_READINGS,
    """appended AS (
        SELECT arg_min(object_id, file_no) AS object_id
        FROM feed_files JOIN file_schemas USING (object_id)
        WHERE feed = 'sensors.readings' AND len(column_names) = 5
          AND object_id NOT IN (SELECT object_id FROM readings WHERE NOT is_usable)
        GROUP BY etag)""",
    "SELECT * EXCLUDE (is_usable) FROM readings SEMI JOIN appended USING (object_id)",
)
