"""DuckDB SQL reference queries for the jobs in ``publishing``."""

from quayside.plans.common_sql import build_query, stem

PARQUET_EXTERNAL_TABLE = """
SELECT version_no, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples, sum(fee)::DECIMAL(20, 2) AS fee_total,
       min(taken_on) AS first_taken_on, max(updated_at) AS last_updated_at
FROM staged_samples GROUP BY version_no"""

_MAPPED_TYPES = """
mapped AS (
    SELECT *, CASE regexp_extract(logical_type, '^(int64$|Object$|None$|Interval|Int|Float|String|Bool|Timestamp|Date)')
              WHEN 'int64' THEN 'BIGINT' WHEN 'Int' THEN IF(physical_type = 'INT64', 'BIGINT', 'INTEGER')
              WHEN 'Float' THEN 'DOUBLE' WHEN 'String' THEN 'VARCHAR' WHEN 'Object' THEN 'VARCHAR'
              WHEN 'Bool' THEN 'BOOLEAN' WHEN 'Timestamp' THEN 'TIMESTAMP' WHEN 'Date' THEN 'DATE'
              WHEN 'None' THEN physical_type END AS matched,
           coalesce(matched, 'VARCHAR') AS sql_type
    FROM parquet_footers)"""

FOOTER_TYPE_MAPPING = build_query(
    _MAPPED_TYPES,
    """SELECT object_id, count(*) AS n_columns, count(*) - count(matched) AS n_fallbacks,
              list(sql_type ORDER BY column_no) AS sql_types,
              string_agg(field_name || ' ' || sql_type, ',' || chr(10) ORDER BY column_no) AS column_list
       FROM mapped GROUP BY object_id""",
)

STAGED_TYPE_CONFLICTS = build_query(
    _MAPPED_TYPES,
    f"""staged AS (
        SELECT object_id, lower(split_part(object_key, '/', 2) || '.' || {stem("object_key")}) AS feed
        FROM store_objects WHERE bucket_name = 'loading' AND regexp_full_match(object_key, 'ingest(/[^/]+){{3}}'))""",
    """SELECT feed, field_name, sql_type, count(DISTINCT object_id) AS n_files, min(object_id) AS example_id,
              row_number() OVER (PARTITION BY feed, field_name ORDER BY n_files DESC, sql_type) = 1 AS is_commonest
       FROM mapped JOIN staged USING (object_id) GROUP BY feed, field_name, sql_type
       QUALIFY count(*) OVER (PARTITION BY feed, field_name) > 1""",
)

TYPE_NORMALISATION = """
SELECT * REPLACE (fee::TEXT AS fee, urgency::INT AS urgency, rack::INT AS rack, volume_ml::DOUBLE AS volume_ml,
                  make_timestamp(epoch_us(arrived_at)) AS arrived_at,
                  to_json(flags)::TEXT AS flags, to_json(device)::TEXT AS device)
FROM staged_samples"""

TABLE_PUBLISH = """
SELECT row_id, version_no, sample_id, updated_at, site_code, analyte, reading, taken_on FROM staged_samples"""

_MERGED = """
candidates AS (
    SELECT * FROM staged_samples WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY updated_at DESC, row_id DESC) = 1),
applied AS (
    SELECT c.sample_id, c.updated_at, c.site_code, c.analyte, c.reading, c.fee,
           IF(p.sample_id IS NULL, 'inserted', 'updated') AS action, row_id
    FROM candidates c LEFT JOIN published_samples p ON c.sample_id = p.sample_id
    WHERE p.updated_at IS NULL OR p.updated_at < c.updated_at),
merged AS (
    SELECT * FROM applied
    UNION ALL SELECT *, 'kept', NULL FROM published_samples ANTI JOIN applied USING (sample_id))"""

HOLDING_TABLE_MERGE = build_query(_MERGED, "SELECT * FROM merged")

STREAM_HOLDING_MERGE = build_query(_MERGED, "SELECT * EXCLUDE (action) FROM merged")

RECORD_VERSION_HISTORY = build_query(
    """states AS (
        SELECT *, {'site_code': site_code, 'analyte': analyte, 'reading': reading, 'fee': fee} AS state
        FROM staged_samples WHERE sample_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sample_id, updated_at ORDER BY row_id DESC) = 1)""",
    """changes AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sample_id ORDER BY updated_at))""",
    """SELECT sample_id, updated_at AS valid_from,
              lead(updated_at) OVER (PARTITION BY sample_id ORDER BY updated_at) AS valid_to,
              version_no, site_code, analyte, reading, fee
       FROM changes""",
)
