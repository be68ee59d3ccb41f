"""DuckDB SQL reference queries for the jobs in ``messages``."""

from quayside.plans.common_sql import (
    LISTING,
    MESSAGES,
    has_valid_folders,
    is_identifier,
    json_string,
    parent,
    sanitise,
    build_query,
    stem,
)

NOTIFICATION_UNPACK = build_query(
    MESSAGES, "SELECT * EXCLUDE (received_at, status) FROM uploads"
)

NOTIFICATION_VALIDATION = build_query(
    MESSAGES,
    "SELECT message_id, status, IF(status = 'malformed', NULL, src_file_path) AS path FROM messages",
)

NOTIFICATION_RECORDS = build_query(MESSAGES, "SELECT * FROM event_log")

OBJECT_ROUTES = build_query(
    MESSAGES,
    """SELECT message_id, source, dataset, target_table, location, load_id,
              lower('par.' || dataset || '_' || load_id) AS staging_table,
              concat_ws('/', 'loading/ingest', dataset, load_id, string_split(source, '/')[-1][:-5] || '.parquet')
                  AS staging_file
       FROM routes""",
)

OBJECT_ROUTES_UNIQUE_NAMES = build_query(
    MESSAGES,
    """SELECT full_file_path, etag, message_id, count(*) OVER content AS n_messages, dataset,
              routes.target_table AS base_table, 'working/' || routes.location AS base_location, load_id,
              lower(base_table || '_' || load_id) AS target_table, base_location || '_' || load_id AS location
       FROM routes
       WINDOW content AS (PARTITION BY full_file_path, etag)
       QUALIFY message_id = min(message_id) OVER content""",
)

TARGET_COLLISIONS = build_query(
    MESSAGES,
    """SELECT target_table, count(*) AS n_messages, count(DISTINCT source) AS n_sources,
              count(DISTINCT etag) AS n_etags, count(DISTINCT location) AS n_locations,
              arg_min(source, message_id) AS first_source, arg_max(source, message_id) AS last_source
       FROM routes GROUP BY target_table HAVING n_sources > 1""",
)

REJECTED_UPLOAD_REPAIR = build_query(
    MESSAGES,
    f"""repairs AS (
        SELECT message_id, status AS reason, object_key, object_id,
               lower(coalesce(nullif({sanitise("string_split(object_key, '/')[:-2][1]")}, ''), 'none')) AS dataset,
               lower({sanitise(stem("object_key"))}) AS name
        FROM messages JOIN event_log USING (message_id) LEFT JOIN store_objects USING (bucket_name, object_key)
        WHERE record_no = 1 AND status IN ('bad_path', 'bad_identifier'))""",
    """SELECT message_id, reason, object_key, object_id,
              CASE WHEN regexp_matches(dataset, '^[a-z]') AND regexp_matches(name, '^[a-z]')
                   THEN dataset || '.' || name || '_20' END AS target_table,
              object_id IS NOT NULL AND target_table IS NOT NULL AS can_retry
       FROM repairs""",
)

TAG_ROUTES = build_query(
    LISTING,
    f"""hints AS (
        SELECT object_id, {stem("object_key")} AS stem, string_split(object_key, '/')[:-2] AS folders,
               list_filter(tags, lambda t: t.tag_key = 'dataset' AND t.tag_value <> '')[1].tag_value AS dataset_tag,
               list_filter(tags, lambda t: t.tag_key = 'version' AND t.tag_value <> '')[1].tag_value AS version_tag
        FROM landed_csv)""",
    f"""SELECT object_id,
               coalesce(dataset_tag, nullif(folders[1], ''), 'none') AS dataset,
               coalesce(version_tag, nullif(folders[2], ''), '20') AS version,
               IF(dataset_tag IS NOT NULL, 'tag', IF(folders[1] <> '', 'folder', 'default')) AS dataset_from,
               IF(version_tag IS NOT NULL, 'tag', IF(folders[2] <> '', 'folder', 'default')) AS version_from,
               {is_identifier("dataset")} AND {is_identifier("stem || '_' || version")} AS is_valid,
               CASE WHEN is_valid THEN lower(dataset || '.' || stem || '_' || version) END AS target_table,
               CASE WHEN is_valid THEN lower(dataset) || '/' || version || '/' || stem END AS location
        FROM hints""",
)

REQUESTS = f"""
settings AS (
    SELECT *, CASE WHEN json_valid(conf) THEN conf END AS doc, {json_string("doc", "$.ingest_key")} AS ingest_key,
           {sanitise(f"coalesce({json_string('doc', '$.dataset')}, {parent('ingest_key')})")} AS dataset,
           CASE WHEN ingest_key IS NULL OR json_type(doc, '$.dataset') <> 'VARCHAR'
                     OR json_type(doc, '$.debug') <> 'BOOLEAN' OR json_type(doc, '$.ingest_delete') <> 'BOOLEAN'
                     THEN 'bad_settings'
                WHEN NOT ends_with(ingest_key, '.csv') THEN 'not_csv'
                WHEN NOT {has_valid_folders("ingest_key")} THEN 'bad_path'
                WHEN NOT regexp_matches(dataset, '^[A-Za-z]') THEN 'bad_identifier'
                ELSE 'ok' END AS status
    FROM ingest_requests),
accepted AS (
    SELECT request_id, ingest_key, dataset,
           sha1('dag_id=' || dag_id || '/run_id=' || run_id || '/task_id=' || task_id) || '_' || try_number AS load_id,
           lower('ingest.' || dataset || '_' || load_id) AS target_table,
           'working/ingest/' || dataset || '/' || load_id AS location,
           coalesce((doc ->> '$.debug') = 'true', false) AS debug,
           coalesce((doc ->> '$.ingest_delete') = 'true', false) AS ingest_delete
    FROM settings WHERE status = 'ok'),
requests AS (SELECT * FROM (SELECT request_id, status FROM settings) LEFT JOIN accepted USING (request_id))"""

BATCH_REQUEST_PLAN = build_query(
    REQUESTS, "SELECT * EXCLUDE (ingest_key) FROM requests"
)
