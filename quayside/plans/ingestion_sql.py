"""DuckDB reference queries for the expected results of the jobs in ``ingestion``."""

from quayside.plans.common_sql import (
    FILES,
    MESSAGES,
    is_type_mismatch,
    narrowest_type,
    parent,
    sanitise,
    build_query,
    unique_names,
)
from quayside.plans.csv_reading_sql import SAMPLES
from quayside.plans.messages_sql import REQUESTS
from quayside.plans.stewardship_sql import FEED_CELLS

_LOADS = f"""{MESSAGES}, {FILES},
attempts AS (
    SELECT routes.*, stored.object_id, n_rows
    FROM routes LEFT JOIN newest_objects stored ON bucket = bucket_name AND src_file_path = object_key
    LEFT JOIN sound ON stored.object_id = sound.object_id),
loadable AS (SELECT * EXCLUDE (n_rows) FROM attempts WHERE n_rows IS NOT NULL),
first_loads AS (SELECT * FROM loadable QUALIFY message_id = min(message_id) OVER (PARTITION BY target_table)),
last_loads AS (SELECT * FROM loadable QUALIFY message_id = max(message_id) OVER (PARTITION BY target_table)),
described AS (
    SELECT object_id, column_no, column_name, column_type, n_rows, n_rows - n_values AS n_nulls,
           CASE column_type WHEN 'boolean' THEN count(DISTINCT v_boolean) WHEN 'bigint' THEN count(DISTINCT v_bigint)
                WHEN 'double' THEN count(DISTINCT v_double) WHEN 'timestamp_ntz' THEN count(DISTINCT v_timestamp_ntz)
                ELSE count(DISTINCT value) END AS n_distinct
    FROM file_columns LEFT JOIN cells USING (object_id, column_no)
    GROUP BY object_id, column_no, column_name, column_type, n_rows, n_values)"""

# Recursive CTE that processes ``claims`` in ``turn`` order, accumulating the created tables and deleted objects.
_SEQUENTIAL_LOADS = """
turns(turn, outcome, made, deleted) AS (
    SELECT 0::BIGINT, '', []::TEXT[], []::BIGINT[]
    UNION ALL
    SELECT claims.turn,
           CASE WHEN object_id IS NULL OR list_contains(deleted, object_id) THEN 'missing'
                WHEN n_rows IS NULL THEN 'bad_csv'
                WHEN list_contains(made, target_table) THEN 'exists' ELSE 'loaded' END AS result,
           IF(result = 'loaded', list_append(made, target_table), made),
           IF(result = 'loaded' AND ingest_delete, list_append(deleted, object_id), deleted)
    FROM turns JOIN claims ON claims.turn = turns.turn + 1)"""

EVENT_INGEST = build_query(
    _LOADS,
    """SELECT target_table, location, message_id, described.* EXCLUDE (object_id)
       FROM first_loads JOIN described USING (object_id)""",
)

EVENT_INGEST_OVERWRITE = build_query(
    _LOADS,
    "SELECT target_table, message_id, described.* FROM last_loads JOIN described USING (object_id)",
)

EVENT_INGEST_WITH_CLEANUP = build_query(
    _LOADS,
    """claims AS MATERIALIZED (
        SELECT object_id, target_table, n_rows, arg_min(location, message_id) AS location, true AS ingest_delete,
               row_number() OVER (ORDER BY min(message_id)) AS turn
        FROM attempts WHERE object_id IS NOT NULL GROUP BY object_id, target_table, n_rows)""",
    _SEQUENTIAL_LOADS,
    """SELECT object_id,
              CASE WHEN bool_or(outcome = 'loaded') THEN 'deleted'
                   WHEN max(n_rows) IS NULL THEN 'kept_bad_csv' ELSE 'kept_exists' END AS outcome,
              max(target_table) FILTER (WHERE outcome = 'loaded') AS target_table,
              max('working/' || location) FILTER (WHERE outcome = 'loaded') AS location,
              max(n_rows) FILTER (WHERE outcome = 'loaded') AS n_rows
       FROM claims JOIN turns USING (turn) GROUP BY object_id""",
)

EVENT_INGEST_VERSIONED = build_query(
    _LOADS,
    """versions AS (
        SELECT dataset, lower(filename) AS table_name,
               coalesce(string_split(src_file_path, '/')[:-2][2], '20') AS version,
               min(message_id) AS message_id, arg_min(object_id, message_id) AS object_id
        FROM loadable GROUP BY ALL)""",
    """SELECT versions.*, n_rows, n_nulls, column_types,
              message_id = max(message_id) OVER (PARTITION BY dataset, table_name) AS is_current
       FROM versions JOIN file_schemas USING (object_id)""",
)

LOAD_LEDGER = build_query(
    _LOADS,
    """SELECT message_id, messages.received_at,
              CASE WHEN messages.status <> 'ok' THEN messages.status WHEN attempts.object_id IS NULL THEN 'missing'
                   WHEN n_rows IS NULL THEN 'bad_csv' WHEN first_loads.object_id IS NULL THEN 'exists'
                   ELSE 'loaded' END AS status,
              uploads."user" AS principal, uploads.etag, attempts.target_table, attempts.object_id,
              IF(first_loads.object_id IS NULL, NULL, n_rows) AS n_rows
       FROM messages LEFT JOIN uploads USING (message_id) LEFT JOIN attempts USING (message_id)
       LEFT JOIN first_loads USING (message_id)""",
)

STREAM_TABLE_ANNOUNCEMENTS = build_query(
    _LOADS,
    """announcements AS (
        SELECT target_table, location, source, message_id, etag, "user" AS principal, n_rows, column_names
        FROM first_loads JOIN file_schemas USING (object_id))""",
    "SELECT *, to_json(announcements)::TEXT AS body FROM announcements",
)

CATALOG_RECOVERY = build_query(
    _LOADS,
    """SELECT target_table, location, column_names, column_types, n_rows
       FROM first_loads JOIN file_schemas USING (object_id)""",
)

BATCH_INGEST = build_query(
    REQUESTS,
    FILES,
    """claims AS MATERIALIZED (
        SELECT requests.*, stored.object_id, n_rows, row_number() OVER (ORDER BY request_id) AS turn
        FROM requests LEFT JOIN newest_objects stored ON bucket_name = 'ingest' AND object_key = ingest_key
        LEFT JOIN sound ON stored.object_id = sound.object_id)""",
    _SEQUENTIAL_LOADS,
    """loaded AS (
        SELECT request_id, target_table, location, claims.n_rows, column_names, column_types
        FROM claims JOIN turns USING (turn) JOIN file_schemas USING (object_id) WHERE outcome = 'loaded')""",
    """SELECT request_id, IF(status = 'ok', outcome, status) AS status, loaded.* EXCLUDE (request_id),
              outcome = 'loaded' AND ingest_delete AS source_deleted,
              outcome IN ('loaded', 'exists') AND debug AS staging_kept
       FROM claims JOIN turns USING (turn) LEFT JOIN loaded USING (request_id)""",
)

FOLDER_RELOAD = build_query(
    MESSAGES,
    FILES,
    SAMPLES,
    f"""placed AS (
        SELECT object_id, bucket_name, object_key, {parent("object_key")} AS folder, header, n_rows
        FROM store_objects JOIN headers USING (object_id) LEFT JOIN sound USING (object_id))""",
    """uniform_folders AS (
        SELECT bucket_name, folder FROM placed GROUP BY ALL
        HAVING count(n_rows) = count(*) AND count(DISTINCT len(header)) = 1)""",
    """folder_columns AS (
        SELECT bucket_name, folder, column_no, sum(placed.n_rows)::BIGINT AS n_rows,
               sum(placed.n_rows - n_values)::BIGINT AS n_nulls
        FROM placed JOIN file_columns USING (object_id) GROUP BY ALL)""",
    f"""broken_types AS (
        SELECT DISTINCT bucket_name, folder, column_no, sample_type
        FROM placed JOIN cells USING (object_id), (SELECT DISTINCT sample_type FROM samples)
        WHERE {is_type_mismatch("sample_type")})""",
    """usable AS (
        SELECT * FROM placed SEMI JOIN uniform_folders USING (bucket_name, folder)
        SEMI JOIN newest_objects USING (object_id)
        WHERE object_id NOT IN (SELECT object_id FROM placed JOIN samples USING (object_id)
                                JOIN broken_types USING (bucket_name, folder, column_no, sample_type)))""",
    f"""reloads AS (
        SELECT lower({sanitise("dir_name", repeat="")}) AS table_name, message_id, head_path, object_id, bucket_name,
               folder, {unique_names("header", repeat="")} AS names
        FROM uploads JOIN usable ON bucket = bucket_name AND src_file_path = object_key
        WHERE contains(src_file_path, '/') AND table_name <> ''
        QUALIFY message_id = max(message_id) OVER (PARTITION BY table_name))""",
    """SELECT table_name, message_id, head_path, column_no, names[column_no] AS column_name,
              sample_type AS column_type, n_rows, n_nulls
       FROM reloads JOIN samples USING (object_id) JOIN folder_columns USING (bucket_name, folder, column_no)""",
)

BUCKET_BACKFILL = build_query(
    FEED_CELLS,
    "feed_rows AS (SELECT feed, sum(n_rows)::BIGINT AS n FROM feed_files JOIN sound USING (object_id) GROUP BY feed)",
    f"""merged AS (
        SELECT feed, column_name, {narrowest_type()} AS merged_type, count(value) AS n_filled,
               CASE merged_type WHEN 'boolean' THEN count(DISTINCT v_boolean)
                    WHEN 'bigint' THEN count(DISTINCT v_bigint) WHEN 'double' THEN count(DISTINCT v_double)
                    WHEN 'timestamp_ntz' THEN count(DISTINCT v_timestamp_ntz)
                    ELSE count(DISTINCT value) END AS n_distinct,
               count(DISTINCT object_id) FILTER (WHERE value IS NOT NULL) AS n_files
        FROM feed_cells GROUP BY feed, column_name)""",
    """SELECT feed AS target_table, column_name, merged_type AS column_type, 'orc' AS table_format, n AS n_rows,
              n - n_filled AS n_nulls, n_distinct, n_files
       FROM merged JOIN feed_rows USING (feed)""",
)

SHARED_STORE_DRAIN = build_query(
    _LOADS,
    REQUESTS,
    """claims AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY job DESC, trigger_id) AS turn FROM (
            SELECT 'request' AS job, request_id AS trigger_id, object_id, target_table, n_rows, ingest_delete
            FROM requests JOIN newest_objects ON bucket_name = 'ingest' AND object_key = ingest_key
            JOIN sound USING (object_id)
            UNION ALL
            SELECT 'event', min(message_id), object_id, target_table, n_rows, true
            FROM attempts WHERE n_rows IS NOT NULL GROUP BY object_id, target_table, n_rows))""",
    _SEQUENTIAL_LOADS,
    """deletions AS (SELECT * FROM claims JOIN turns USING (turn) WHERE outcome = 'loaded' AND ingest_delete)""",
    """SELECT object_id, object_key, job IS NULL AS is_listed, job AS deleted_by, trigger_id, target_table, n_rows
       FROM newest_objects LEFT JOIN deletions USING (object_id) WHERE bucket_name = 'ingest'""",
)
