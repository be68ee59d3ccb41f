"""Common table expressions (CTEs) and SQL helpers shared by the jobs' DuckDB reference queries."""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by the final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def json_string(value: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or null for any other JSON type."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


def sanitise(text: str, repeat: str = "+") -> str:
    """Return SQL that replaces each non-alphanumeric run (each character if ``repeat=''``) with ``_``, then trims underscores."""
    return f"trim(regexp_replace({text}, '[^A-Za-z0-9]{repeat}', '_', 'g'), '_')"


def parent(path: str) -> str:
    """Return SQL for the part of the path before its last slash."""
    return f"array_to_string(string_split({path}, '/')[:-2], '/')"


def stem(path: str) -> str:
    """Return SQL for the path's last segment, up to its first dot."""
    return f"split_part(string_split({path}, '/')[-1], '.', 1)"


def has_valid_folders(path: str) -> str:
    """Return a SQL predicate checking that the path has at least one folder and all folder names are valid."""
    return f"regexp_full_match({path}, '([A-Za-z0-9_-]+/)+[^/]*')"


def is_identifier(name: str) -> str:
    """Return a SQL predicate checking that the name is a valid namespace or table identifier."""
    return f"regexp_full_match({name}, '[A-Za-z]([A-Za-z0-9_]*[A-Za-z0-9])?')"


def fields(line: str, delimiter: str) -> str:
    """Return SQL that parses a CSV record into a list of values, or null if it is malformed."""
    delimiter_regex = f"'[' || {delimiter} || ']'"
    field_regex = rf"""'("(?:[^"]|"")*"|[^"\r\n' || {delimiter} || ']*)'"""
    return f"""CASE WHEN regexp_full_match({line}, {field_regex} || '(' || {delimiter_regex} || {field_regex} || ')*')
        THEN list_transform(regexp_extract_all({line} || {delimiter}, {field_regex} || {delimiter_regex}, 1),
                            lambda t: nullif(IF(t[1] = '"', replace(t[2:-2], '""', '"'), t), '')) END"""


def cast_if_fits(text: str, sql_type: str) -> str:
    """Return SQL that casts the text to ``sql_type``, or null if it is not valid for that type."""
    date_regex = r"\d{4}-\d\d-\d\d"
    time_regex = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    pattern, duckdb_type, condition = {
        "boolean": ("[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]", "BOOLEAN", "true"),
        "bigint": (r"-?(0|[1-9]\d*)", "BIGINT", "true"),
        "double": (
            r"-?(0|[1-9]\d{0,14})(\.\d+)?([eE][-+]?\d+)?",
            "DOUBLE",
            f"isfinite(try_cast({text} AS DOUBLE))",
        ),
        "date": (date_regex, "DATE", f"{text} >= '0001'"),
        "timestamp_ntz": (
            f"{date_regex}([ T]{time_regex})?",
            "TIMESTAMP",
            f"{text} >= '0001'",
        ),
        "string": ("(?s).*", "VARCHAR", "true"),
    }[sql_type]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {condition} THEN try_cast({text} AS {duckdb_type}) END"


def narrowest_type(condition: str = "true") -> str:
    """Return a SQL aggregate over ``cells`` that infers the narrowest type for the values matching ``condition``."""
    cases = (
        f"WHEN bool_and(v_{sql_type} IS NOT NULL) FILTER (WHERE value IS NOT NULL AND {condition}) THEN '{sql_type}'"
        for sql_type in TYPES
    )
    return f"CASE {' '.join(cases)} ELSE 'string' END"


def is_type_mismatch(sql_type: str) -> str:
    """Return a SQL predicate for ``cells`` rows whose value cannot be cast to the type named by the ``sql_type`` expression."""
    cases = " ".join(f"WHEN '{name}' THEN v_{name} IS NULL" for name in TYPES)
    return f"(value IS NOT NULL AND CASE {sql_type} {cases} END)"


def unique_names(header: str, repeat: str = "+") -> str:
    """Return SQL that converts a list of header fields into sanitised, unique column names."""
    return f"""list_reduce(
        list_transform({header}, lambda h, i: [coalesce(nullif({sanitise("h", repeat)}, ''), 'col_' || i)]),
        lambda taken, wanted: list_append(taken, list_filter(
            wanted || list_transform(range(2, len(taken) + 3), lambda n: wanted[1] || '_' || n),
            lambda name: NOT list_contains(list_transform(taken, lambda t: lower(t)), lower(name)))[1]))"""


TYPES = ["boolean", "bigint", "double", "date", "timestamp_ntz", "string"]

# A key token is the longest valid prefix of a percent-encoded UTF-8 sequence, or else a single escape or character.
_UTF8_CONTINUATION_PATTERN = "%[89AB][0-9A-F]"
_KEY_TOKEN_PATTERN = (
    f"(?is)(%F0%[9AB].|%F[1-3]{_UTF8_CONTINUATION_PATTERN}|%F4%8.)({_UTF8_CONTINUATION_PATTERN}){{0,2}}|(%E0%[AB].|%ED%[89].|%E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN})({_UTF8_CONTINUATION_PATTERN})?"
    f"|%(C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}|%..|."
)

MESSAGES = rf"""
documents AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(body) THEN body END AS doc FROM notifications),
raw_event_log AS (
    SELECT message_id, record_no,
           {json_string("record", "$.eventName")} AS event_name,
           {json_string("record", "$.eventTime")} AS time_text,
           {json_string("record", "$.userIdentity.principalId")} AS principal,
           {json_string("record", "$.s3.bucket.name")} AS bucket_name,
           {json_string("record", "$.s3.object.key")} AS raw_key,
           {json_string("record", "$.s3.object.eTag")} AS etag,
           CASE WHEN json_type(record, '$.s3.object.size') LIKE '%BIGINT'
                THEN try_cast(record ->> '$.s3.object.size' AS BIGINT) END AS size_bytes,
           {json_string("record", "$.s3.object.sequencer")} AS sequencer
    FROM (SELECT message_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
          FROM (SELECT message_id, json_extract(doc, '$.Records[*]') AS records FROM documents))),
event_log AS (
    SELECT message_id, record_no, event_name,
           CASE WHEN regexp_full_match(time_text, '[-\d]{{10}}T[:\d]{{8}}\.\d{{3}}Z')
                THEN {cast_if_fits("time_text[:23]", "timestamp_ntz")} END AS event_time,
           principal, bucket_name,
           CASE WHEN regexp_full_match(raw_key, '([^%]|%[0-9A-Fa-f]{{2}})*') THEN array_to_string(list_transform(
                regexp_extract_all(replace(raw_key, '+', ' '), '{_KEY_TOKEN_PATTERN}'),
                lambda piece: coalesce(try(url_decode(piece)), chr(65533))), '') END AS object_key,
           etag, size_bytes, sequencer
    FROM raw_event_log),
unpacked AS (
    SELECT message_id, received_at, principal AS "user", bucket_name AS bucket,
           replace(raw_key, '%2F', '/') AS src_file_path, etag,
           replace(src_file_path, '.csv', '') AS file_name, split_part(src_file_path, '/', 1) AS dir_name,
           {json_string("doc", "$.Key")} AS full_file_path,
           {parent("full_file_path")} AS head_path, {stem("full_file_path")} AS filename
    FROM documents LEFT JOIN (SELECT * FROM raw_event_log WHERE record_no = 1) USING (message_id)),
messages AS (
    SELECT *, CASE WHEN "user" || bucket || src_file_path || etag || full_file_path IS NULL THEN 'malformed'
                   WHEN NOT ends_with(src_file_path, '.csv') THEN 'not_csv'
                   WHEN NOT {has_valid_folders("src_file_path")} THEN 'bad_path'
                   WHEN NOT ({is_identifier("dir_name")} AND {is_identifier("filename || '_20'")}) THEN 'bad_identifier'
                   ELSE 'ok' END AS status
    FROM unpacked),
uploads AS (SELECT * FROM messages WHERE status NOT IN ('malformed', 'not_csv')),
routes AS (
    SELECT *, bucket || '/' || src_file_path AS source, lower(dir_name) AS dataset,
           lower(dataset || '.' || filename || '_20') AS target_table, dataset || '/20/' || filename AS location,
           {sanitise("etag")} || (1000 + CAST('0x' || sha1(full_file_path)[:8] AS BIGINT) % 9000) AS load_id
    FROM messages WHERE status = 'ok'),
object_states AS (
    SELECT bucket_name, object_key, event_name LIKE 's3:ObjectCreated:%' AS is_present,
           message_id, event_time, etag, size_bytes
    FROM event_log
    WHERE bucket_name || object_key || sequencer IS NOT NULL
      AND (event_name LIKE 's3:ObjectCreated:%' OR event_name LIKE 's3:ObjectRemoved:%')
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key ORDER BY sequencer DESC, message_id DESC, record_no DESC) = 1)"""

LISTING = f"""
landed AS (SELECT * FROM store_objects WHERE bucket_name = 'ingest'),
landed_csv AS (SELECT * FROM landed WHERE ends_with(object_key, '.csv')),
feed_files AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY last_modified, object_id) AS file_no
    FROM (SELECT *, lower(split_part(object_key, '/', 1) || '.' || {stem("object_key")}) AS feed,
                 coalesce(string_split(object_key, '/')[:-2][2], '20') AS version
          FROM landed_csv
          WHERE {has_valid_folders("object_key")} AND {is_identifier("split_part(object_key, '/', 1)")}
            AND {is_identifier(stem("object_key") + " || '_20'")}))"""

FILES = f"""
newest_objects AS (
    SELECT * FROM store_objects
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY last_modified DESC, object_id DESC) = 1),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY record_no) - 1 AS data_no
    FROM csv_records WHERE line <> ''),
header_texts AS (
    SELECT object_id, record_no AS header_no, line AS header_line,
           IF(line[1] = chr(65279), line[2:], line) AS text
    FROM lines WHERE data_no = 0),
header_delimiters AS (
    SELECT header_texts.*, delimiter
    FROM header_texts, (VALUES (1, ','), (2, ';'), (3, '|'), (4, chr(9))) candidates(rank, delimiter)
    QUALIFY row_number() OVER (PARTITION BY object_id
        ORDER BY len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), delimiter)) DESC, rank) = 1),
headers AS MATERIALIZED (
    SELECT *, {unique_names("header")} AS names
    FROM (SELECT *, {fields("text", "delimiter")} AS header FROM header_delimiters)),
records AS MATERIALIZED (
    SELECT object_id, record_no, data_no, line, fields,
           CASE WHEN header IS NULL THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quotes'
                WHEN len(fields) < len(header) THEN 'too_few' WHEN len(fields) > len(header) THEN 'too_many'
                ELSE 'good' END AS status
    FROM (SELECT *, CASE WHEN header IS NULL THEN NULL
                         WHEN delimiter = ',' THEN {fields("line", "','")}
                         WHEN delimiter = ';' THEN {fields("line", "';'")}
                         WHEN delimiter = '|' THEN {fields("line", "'|'")}
                         ELSE {fields("line", "chr(9)")} END AS fields
          FROM lines JOIN headers USING (object_id) WHERE data_no > 0)),
sound AS (
    SELECT object_id, count(record_no) AS n_rows
    FROM headers LEFT JOIN records USING (object_id)
    WHERE header IS NOT NULL GROUP BY object_id HAVING count(*) FILTER (WHERE status <> 'good') = 0),
header_columns AS (
    SELECT object_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS header,
           unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT *, {", ".join(f"{cast_if_fits('value', sql_type)} AS v_{sql_type}" for sql_type in TYPES)}
    FROM (SELECT object_id, record_no, data_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
          FROM records WHERE status = 'good')),
file_columns AS (
    SELECT object_id, column_no, header, column_name, n_rows, {narrowest_type()} AS column_type,
           count(value) AS n_values
    FROM header_columns JOIN sound USING (object_id) LEFT JOIN cells USING (object_id, column_no)
    GROUP BY object_id, column_no, header, column_name, n_rows),
file_schemas AS (
    SELECT object_id, n_rows, sum(n_rows - n_values)::BIGINT AS n_nulls,
           list(column_name ORDER BY column_no) AS column_names, list(column_type ORDER BY column_no) AS column_types
    FROM file_columns GROUP BY object_id, n_rows)"""
