"""SQL statements (DuckDB dialect) stating what some queries return.

Each statement reads the flow's tables registered as views under their own
names (``landed_lines``, ``delivery_records``, ...) and is an independent
statement of the query's rules, used to check the Spark jobs row for row.
Records are read with DuckDB's JSON functions: a line counts when it is valid
JSON whose top level is an object.
"""

# Product fields of every landed line that is one JSON object.
_LANDED_RECORDS = r"""
recs AS (
  SELECT file_key, line_no, processing_date, line,
    CASE WHEN json_type(line, '$.Company') = 'VARCHAR' THEN json_extract_string(line, '$.Company') END AS Company,
    CASE WHEN json_type(line, '$.OpSys') = 'VARCHAR' THEN json_extract_string(line, '$.OpSys') END AS OpSys,
    coalesce(json_type(line, '$.laptop_ID') <> 'NULL', false) AS has_id,
    CASE WHEN json_type(line, '$.laptop_ID') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(line, '$.laptop_ID') AS BIGINT)
         WHEN json_type(line, '$.laptop_ID') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.laptop_ID'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(line, '$.laptop_ID') AS BIGINT) END AS laptop_ID,
    CASE WHEN json_type(line, '$.Price_euros') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           THEN CAST(json_extract_string(line, '$.Price_euros') AS DOUBLE)
         WHEN json_type(line, '$.Price_euros') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$.Price_euros'),
                                    '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
           THEN CAST(regexp_replace(json_extract_string(line, '$.Price_euros'), '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS Price_euros
  FROM (SELECT * FROM landed_lines WHERE json_valid(line))
  WHERE json_type(line) = 'OBJECT'
)
"""

_RUN_DATE = "CAST(timezone('UTC', now()) AS DATE)"

BRAND_PRICE_REPORT_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT Company, count(*) FILTER (WHERE has_id) AS total_modelos, avg(Price_euros) AS precio_promedio,
       max(Price_euros) AS precio_mas_alto, {_RUN_DATE} AS fecha_analisis
FROM recs GROUP BY Company
"""

OPSYS_PRICE_REPORT_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT OpSys, count(*) FILTER (WHERE has_id) AS cantidad_dispositivos, avg(Price_euros) AS coste_promedio,
       min(Price_euros) AS coste_minimo, max(Price_euros) AS coste_maximo
FROM recs GROUP BY OpSys
"""

DAILY_BRAND_REPORT_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT Company, count(*) FILTER (WHERE has_id) AS total_modelos, avg(Price_euros) AS precio_promedio,
       max(Price_euros) AS precio_mas_alto, {_RUN_DATE} AS fecha_analisis
FROM recs WHERE processing_date = '2024-03-01' GROUP BY Company
"""

BRAND_REPORT_BY_DATE_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT processing_date, Company, count(*) FILTER (WHERE has_id) AS total_modelos,
       avg(Price_euros) AS precio_promedio, max(Price_euros) AS precio_mas_alto
FROM recs GROUP BY processing_date, Company
"""

OPSYS_REPORT_BY_DATE_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT processing_date, OpSys, count(*) FILTER (WHERE has_id) AS cantidad_dispositivos,
       avg(Price_euros) AS coste_promedio, min(Price_euros) AS coste_minimo, max(Price_euros) AS coste_maximo
FROM recs GROUP BY processing_date, OpSys
"""

DAILY_REPORT_RUNS_SQL = f"""
WITH {_LANDED_RECORDS},
named AS (
  SELECT processing_date, 'brand' AS report, Company AS group_name, has_id, Price_euros FROM recs
  UNION ALL
  SELECT processing_date, 'opsys', OpSys, has_id, Price_euros FROM recs
)
SELECT run_date, report, group_name, count(*) FILTER (WHERE has_id) AS products,
       avg(Price_euros) AS avg_price, min(Price_euros) AS min_price, max(Price_euros) AS max_price
FROM (SELECT DISTINCT processing_date AS run_date FROM recs) JOIN named ON processing_date <= run_date
GROUP BY run_date, report, group_name
"""

BRAND_OPSYS_PRICE_STATS_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT Company, OpSys, count(*) AS records, count(*) FILTER (WHERE has_id) AS total_ids,
       avg(Price_euros) AS avg_price, min(Price_euros) AS min_price, max(Price_euros) AS max_price
FROM recs GROUP BY Company, OpSys
"""

BRAND_RANK_WITHIN_OPSYS_SQL = f"""
WITH {_LANDED_RECORDS},
pairs AS (
  SELECT OpSys, Company, avg(Price_euros) AS avg_price FROM recs
  WHERE OpSys IS NOT NULL AND Company IS NOT NULL GROUP BY OpSys, Company HAVING count(Price_euros) > 0
)
SELECT OpSys, Company, avg_price,
       CAST(rank() OVER (PARTITION BY OpSys ORDER BY avg_price DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY OpSys) AS INTEGER) AS brands
FROM pairs
"""

BRANDS_ABOVE_OVERALL_AVERAGE_SQL = f"""
WITH {_LANDED_RECORDS},
overall AS (SELECT avg(Price_euros) AS overall_avg FROM recs),
brands AS (SELECT Company, avg(Price_euros) AS precio_promedio FROM recs GROUP BY Company)
SELECT Company, precio_promedio, overall_avg, precio_promedio - overall_avg AS difference
FROM brands, overall WHERE precio_promedio > overall_avg
"""

PRICE_OUTLIERS_BY_BRAND_SQL = f"""
WITH {_LANDED_RECORDS},
priced AS (SELECT file_key, line_no, laptop_ID, Company, Price_euros FROM recs WHERE isfinite(Price_euros)),
centred AS (SELECT *, median(Price_euros) OVER (PARTITION BY Company) AS median_price FROM priced),
spread AS (SELECT *, median(abs(Price_euros - median_price)) OVER (PARTITION BY Company) AS mad FROM centred)
SELECT *, CASE WHEN mad > 0 THEN abs(Price_euros - median_price) / mad END AS deviations
FROM spread WHERE abs(Price_euros - median_price) > 5 * mad
"""

PUBLISH_DELIVERY_COUNTS_FAILURES_SQL = """
WITH sizes AS (SELECT file_name, CAST(json_array_length(content) AS BIGINT) AS offered FROM seed_files),
failed AS (SELECT DISTINCT file_name, element_index FROM failed_writes)
SELECT file_name, offered, offered - (SELECT count(*) FROM failed f WHERE f.file_name = s.file_name
                                      AND element_index >= 0 AND element_index < offered) AS sent
FROM sizes s
"""

DEAD_LETTER_FILES_BY_HOUR_SQL = r"""
WITH keys AS (
  SELECT string_split(object_key, '/') AS p, size_bytes FROM object_listing
  WHERE regexp_full_match(object_key, 'errors/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/_.][^/]*') AND NOT suffix(object_key, '_$folder$')
)
SELECT p[2] AS error_type, timezone('UTC', try_strptime(concat_ws('-', p[3], p[4], p[5], p[6]), '%Y-%m-%d-%H')) AS hour,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM keys GROUP BY 1, 2 HAVING hour IS NOT NULL
"""

TOP_BRANDS_BY_AVG_PRICE_SQL = f"""
WITH {_LANDED_RECORDS},
report AS (
  SELECT Company, avg(Price_euros) AS precio_promedio, count(*) FILTER (WHERE has_id) AS total_modelos
  FROM recs GROUP BY Company HAVING count(Price_euros) > 0
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY precio_promedio DESC, Company ASC NULLS LAST) AS INTEGER) AS rank,
         Company, precio_promedio, total_modelos FROM report
)
SELECT * FROM ranked WHERE rank <= 10
"""

RESOLVE_PRICE_TYPES_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT file_key, line_no, laptop_ID, Price_euros FROM recs
"""

MISSING_FIELD_AUDIT_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT processing_date, count(*) AS records,
  count(*) FILTER (WHERE coalesce(json_type(line, '$.laptop_ID'), 'NULL') = 'NULL') AS no_id,
  count(*) FILTER (WHERE coalesce(json_type(line, '$.Company'), 'NULL') = 'NULL') AS no_company,
  count(*) FILTER (WHERE coalesce(json_type(line, '$.OpSys'), 'NULL') = 'NULL') AS no_opsys,
  count(*) FILTER (WHERE Price_euros IS NULL) AS no_price
FROM recs GROUP BY processing_date
"""

PRICE_TYPE_AUDIT_SQL = f"""
WITH {_LANDED_RECORDS},
kinds AS (
  SELECT Price_euros,
    CASE json_type(line, '$.Price_euros')
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'float'
      WHEN 'VARCHAR' THEN CASE WHEN Price_euros IS NULL THEN 'other_text' ELSE 'numeric_text' END
      WHEN 'OBJECT' THEN 'other' WHEN 'ARRAY' THEN 'other'
      ELSE 'missing' END AS kind
  FROM recs
)
SELECT kind, count(*) AS records, count(Price_euros) AS resolved FROM kinds GROUP BY kind
"""

FIELD_PRESENCE_BY_DATE_SQL = f"""
WITH {_LANDED_RECORDS},
fields AS (SELECT processing_date, line, unnest(json_keys(line)) AS field FROM recs)
SELECT processing_date, field, count(*) AS records,
       count(*) FILTER (WHERE json_type(line, '$."' || field || '"') = 'NULL') AS null_values
FROM fields GROUP BY processing_date, field
"""

NEW_FIELDS_BY_DATE_SQL = f"""
WITH {_LANDED_RECORDS},
fields AS (SELECT processing_date, unnest(json_keys(line)) AS field FROM recs),
per_day AS (SELECT field, processing_date, count(*) AS n FROM fields GROUP BY field, processing_date)
SELECT field, min(processing_date) AS first_date, arg_min(n, processing_date) AS records_on_first_date,
       sum(n) AS total_records
FROM per_day GROUP BY field
"""

STAMP_DATE_MISMATCH_SQL = f"""
WITH {_LANDED_RECORDS},
stamps AS (
  SELECT file_key, line_no, processing_date,
    CASE WHEN json_type(line, '$.processed_at') = 'VARCHAR' THEN json_extract_string(line, '$.processed_at') END AS processed_at
  FROM recs
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(processed_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
      THEN strftime(timezone('UTC', TRY_CAST(processed_at AS TIMESTAMPTZ)), '%Y-%m-%d') END AS stamp_date
  FROM stamps
)
SELECT file_key, line_no, processing_date, processed_at, stamp_date FROM dated
WHERE stamp_date IS NULL OR stamp_date <> processing_date
"""

DUPLICATE_LANDED_LINES_SQL = """
SELECT arg_min(file_key, (file_key, line_no)) AS first_file_key, arg_min(line_no, (file_key, line_no)) AS first_line_no,
       count(*) AS copies, count(DISTINCT file_key) AS files, count(DISTINCT processing_date) AS dates
FROM landed_lines GROUP BY line HAVING count(*) > 1
"""

ROWS_PER_PARTITION_SQL = """
SELECT processing_date, count(*) AS lines,
       count(*) FILTER (WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT') AS records,
       count(DISTINCT file_key) AS files, count(DISTINCT line) AS distinct_lines
FROM landed_lines GROUP BY processing_date
"""

BRAND_SPELLING_VARIANTS_SQL = f"""
WITH {_LANDED_RECORDS},
per_text AS (
  SELECT Company AS variant, count(*) AS records,
         lower(regexp_replace(nfc_normalize(Company), '^\\s+|\\s+$', '', 'g')) AS canonical
  FROM recs WHERE Company IS NOT NULL GROUP BY Company
),
shared AS (SELECT canonical, CAST(count(*) AS INTEGER) AS variants FROM per_text GROUP BY canonical HAVING count(*) >= 2)
SELECT canonical, variant, records, variants FROM per_text JOIN shared USING (canonical)
"""

_VISIBLE_FILES = r"""
files AS (
  SELECT *, regexp_extract(object_key, '^raw/product_records/processing_date=([^/]*)/([^/]+)$', 1) AS processing_date
  FROM object_listing
  WHERE regexp_full_match(object_key, 'raw/product_records/processing_date=[^/]*/[^/]+')
    AND NOT regexp_extract(object_key, '[^/]+$') LIKE '\_%' ESCAPE '\'
    AND NOT regexp_extract(object_key, '[^/]+$') LIKE '.%'
    AND NOT object_key LIKE '%\_$folder$' ESCAPE '\'
)
"""

STORAGE_BY_AREA_SQL = r"""
SELECT CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1)
            ELSE regexp_replace(object_key, '_\$folder\$$', '') END AS area,
       CASE WHEN object_key LIKE '%\_$folder$' ESCAPE '\' THEN 'marker'
            WHEN regexp_extract(object_key, '[^/]*$') LIKE '\_%' ESCAPE '\'
              OR regexp_extract(object_key, '[^/]*$') LIKE '.%' THEN 'temp'
            ELSE 'data' END AS kind,
       count(*) AS objects, sum(size_bytes) AS bytes
FROM object_listing GROUP BY 1, 2
"""

REFRESH_RAW_PARTITIONS_SQL = f"""
WITH {_VISIBLE_FILES}
SELECT processing_date, count(*) AS files, sum(size_bytes) AS bytes, max(last_modified) AS last_modified
FROM files GROUP BY processing_date
"""

LATE_LANDED_FILES_SQL = f"""
WITH {_VISIBLE_FILES},
timed AS (
  SELECT object_key, processing_date, last_modified,
         epoch_us(last_modified) - (CAST(epoch(CAST(processing_date AS DATE)) AS BIGINT) + 86400) * 1000000 AS late_us
  FROM files
)
SELECT object_key, processing_date, last_modified, CAST(floor(late_us / 1000000) AS BIGINT) AS lateness_seconds
FROM timed WHERE late_us > 0
"""

NEW_PARTITIONS_SINCE_CRAWL_SQL = f"""
WITH {_VISIBLE_FILES}
SELECT processing_date,
       count(*) FILTER (WHERE last_modified > TIMESTAMPTZ '2024-03-15 12:00:00+00') AS new_files,
       sum(size_bytes) FILTER (WHERE last_modified > TIMESTAMPTZ '2024-03-15 12:00:00+00') AS new_bytes,
       bool_or(last_modified <= TIMESTAMPTZ '2024-03-15 12:00:00+00') AS existed_before
FROM files GROUP BY processing_date
HAVING count(*) FILTER (WHERE last_modified > TIMESTAMPTZ '2024-03-15 12:00:00+00') > 0
"""

LANDED_FILE_INTEGRITY_SQL = f"""
WITH {_VISIBLE_FILES},
per_file AS (
  SELECT file_key, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS line_bytes,
         md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS md5
  FROM landed_lines GROUP BY file_key
),
joined AS (
  SELECT coalesce(p.file_key, f.object_key) AS file_key, p.lines, p.line_bytes, f.size_bytes AS listed_bytes,
         p.md5, f.etag
  FROM per_file p FULL OUTER JOIN files f ON p.file_key = f.object_key
)
SELECT file_key, coalesce(lines, 0) AS lines, CAST(coalesce(line_bytes, 0) AS BIGINT) AS line_bytes, listed_bytes,
  CASE WHEN lines IS NULL THEN 'no_lines' WHEN listed_bytes IS NULL THEN 'unlisted'
       WHEN line_bytes <> listed_bytes THEN 'size_mismatch' WHEN lower(etag) <> md5 THEN 'checksum_mismatch'
       ELSE 'ok' END AS status
FROM joined
"""

# Judgement of a delivered envelope, written with DuckDB's base64, UTF-8 and JSON
# functions.  DuckDB accepts bare NaN and Infinity as JSON, so they are rejected
# by pattern, outside string values.
_JUDGED = r"""
judged AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(data, '[A-Za-z0-9+/]*=*') OR bytes IS NULL THEN 'invalid_base64'
         WHEN text IS NULL THEN 'invalid_utf8'
         WHEN NOT json_valid(text) OR regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'),
                                                     '(^|[^A-Za-z])-?(NaN|Infinity)') THEN 'invalid_json'
         WHEN json_type(CASE WHEN json_valid(text) THEN text END) <> 'OBJECT' THEN 'not_an_object'
    END AS error_type
  FROM (
    SELECT *, try(decode(bytes)) AS text FROM (
      SELECT *, CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*=*') AND length(data) % 4 <> 1
                     THEN try(from_base64(data || repeat('=', (4 - length(data) % 4) % 4))) END AS bytes
      FROM delivery_records
    )
  )
)
"""

CLASSIFY_ENVELOPES_SQL = f"""
WITH {_JUDGED}
SELECT invocation_id, record_id, CASE WHEN error_type IS NULL THEN 'Ok' ELSE 'ProcessingFailed' END AS result,
       error_type
FROM judged
"""

DEAD_LETTER_SUMMARY_SQL = f"""
WITH {_JUDGED}
SELECT error_type, count(*) AS failed_rows, count(DISTINCT record_id) AS distinct_records
FROM judged WHERE error_type IS NOT NULL GROUP BY error_type
"""

INGEST_RECONCILIATION_SQL = f"""
WITH {_JUDGED}
SELECT invocation_id, count(*) AS offered, count(*) FILTER (WHERE error_type IS NULL) AS ok,
       count(*) FILTER (WHERE error_type IS NOT NULL) AS failed,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM judged GROUP BY invocation_id
"""

REDELIVERED_RECORDS_SQL = """
SELECT record_id, count(*) AS deliveries, count(DISTINCT invocation_id) AS invocations,
       count(DISTINCT data) = 1 AS same_data
FROM delivery_records GROUP BY record_id HAVING count(*) > 1
"""

_SEED_ELEMENTS = """
elements AS (
  SELECT file_name, CAST(e.idx - 1 AS INTEGER) AS element_index, e.elem AS elem
  FROM seed_files, unnest(CAST(json_extract(content, '$[*]') AS JSON[])) WITH ORDINALITY AS e(elem, idx)
)
"""

EXPLODE_SEED_ARRAYS_SQL = rf"""
WITH {_SEED_ELEMENTS}
SELECT file_name, element_index,
  CASE WHEN json_type(elem, '$.laptop_ID') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(elem, '$.laptop_ID') AS BIGINT)
       WHEN json_type(elem, '$.laptop_ID') = 'VARCHAR' AND regexp_full_match(json_extract_string(elem, '$.laptop_ID'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(elem, '$.laptop_ID') AS BIGINT) END AS laptop_ID,
  CASE WHEN json_type(elem, '$.Company') = 'VARCHAR' THEN json_extract_string(elem, '$.Company') END AS Company,
  CASE WHEN json_type(elem, '$.OpSys') = 'VARCHAR' THEN json_extract_string(elem, '$.OpSys') END AS OpSys,
  CASE WHEN json_type(elem, '$.Price_euros') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(elem, '$.Price_euros') AS DOUBLE)
       WHEN json_type(elem, '$.Price_euros') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(elem, '$.Price_euros'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_replace(json_extract_string(elem, '$.Price_euros'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Price_euros
FROM elements
"""

def _id_of(text: str) -> str:
    return f"""CASE WHEN json_type({text}, '$.laptop_ID') IN ('UBIGINT', 'BIGINT')
              OR json_type({text}, '$.laptop_ID') = 'VARCHAR' AND regexp_full_match(json_extract_string({text}, '$.laptop_ID'), '[0-9]+')
            THEN TRY_CAST(json_extract_string({text}, '$.laptop_ID') AS BIGINT) END"""


EXPORTED_PRODUCTS_NOT_LANDED_SQL = rf"""
WITH {_LANDED_RECORDS}, {_SEED_ELEMENTS}, {_JUDGED},
exported AS (SELECT {_id_of('elem')} AS laptop_ID, count(*) AS n, min(file_name) AS first_file FROM elements GROUP BY 1),
streamed AS (SELECT {_id_of('payload')} AS laptop_ID, count(*) AS n
             FROM (SELECT payload FROM stream_messages WHERE json_valid(payload) AND NOT regexp_matches(
               regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(^|[^A-Za-z])-?(NaN|Infinity)')) WHERE json_type(payload) = 'OBJECT' GROUP BY 1),
delivered AS (SELECT {_id_of('text')} AS laptop_ID, count(*) AS n FROM (SELECT text FROM judged WHERE error_type IS NULL) GROUP BY 1)
SELECT e.laptop_ID, e.n AS exported, coalesce(s.n, 0) AS streamed, coalesce(d.n, 0) AS delivered, first_file
FROM exported e LEFT JOIN streamed s USING (laptop_ID) LEFT JOIN delivered d USING (laptop_ID)
WHERE e.laptop_ID IS NOT NULL AND e.laptop_ID NOT IN (SELECT laptop_ID FROM recs WHERE laptop_ID IS NOT NULL)
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {_LANDED_RECORDS},
seen AS (
  SELECT laptop_ID, CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) AS seen_at, max(Price_euros) AS price FROM recs
  WHERE laptop_ID IS NOT NULL AND Price_euros IS NOT NULL AND json_type(line, '$.processed_at') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(line, '$.processed_at'), '[0-9-]+T[0-9:]+([.][0-9]+)?[+]00:00')
  GROUP BY 1, 2
),
runs AS (SELECT *, row_number() OVER (PARTITION BY laptop_ID ORDER BY seen_at) - row_number() OVER (PARTITION BY laptop_ID, price ORDER BY seen_at) AS run FROM seen),
periods AS (SELECT laptop_ID, min(seen_at) AS valid_from, price, count(*) AS sightings FROM runs GROUP BY laptop_ID, price, run)
SELECT laptop_ID, valid_from, lead(valid_from) OVER (PARTITION BY laptop_ID ORDER BY valid_from) AS valid_to, price AS Price_euros, sightings
FROM periods
"""

STREAM_KEY_COUNTS_SQL = f"""
WITH {_SEED_ELEMENTS},
keyed AS (
  SELECT CASE WHEN json_type(elem, '$.Company') = 'VARCHAR' THEN json_extract_string(elem, '$.Company')
              ELSE 'None' END AS key
  FROM elements
)
SELECT key, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share FROM keyed GROUP BY key
"""

PUBLISH_DELIVERY_COUNTS_SQL = """
SELECT file_name, CAST(json_array_length(content) AS BIGINT) AS offered,
       CAST(json_array_length(content) AS BIGINT) AS sent
FROM seed_files
"""

STREAM_KEY_SKEW_SQL = """
SELECT shard_key, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, shard_key) AS INTEGER) AS rank
FROM stream_messages GROUP BY shard_key
"""

ARRIVAL_COUNTS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start, count(*) AS messages,
       sum(octet_length(encode(payload))) AS payload_bytes, max(octet_length(encode(payload))) AS max_payload_bytes
FROM stream_messages GROUP BY 1
"""

STREAM_RESENT_MESSAGES_SQL = """
WITH numbered AS (
  SELECT seq_no, shard_key,
         min(seq_no) OVER (PARTITION BY shard_key, payload) AS first_seq_no,
         row_number() OVER (PARTITION BY shard_key, payload ORDER BY seq_no) AS copies_so_far
  FROM stream_messages
)
SELECT seq_no, first_seq_no, shard_key, copies_so_far FROM numbered WHERE copies_so_far >= 2
"""

DAILY_PRICE_CHANGE_BY_BRAND_SQL = f"""
WITH {_LANDED_RECORDS},
daily AS (
  SELECT processing_date, Company, avg(Price_euros) AS precio_promedio, count(Price_euros) AS prices
  FROM recs GROUP BY processing_date, Company HAVING count(Price_euros) > 0
)
SELECT processing_date, Company, precio_promedio, prices,
       lag(processing_date) OVER (PARTITION BY Company ORDER BY processing_date) AS previous_date,
       precio_promedio - lag(precio_promedio) OVER (PARTITION BY Company ORDER BY processing_date) AS change
FROM daily
"""

# Every landed version of each product id, newest first (rn = 1).
_LATEST_RANKED = """
stamped AS (
  SELECT *, CASE WHEN json_type(line, '$.processed_at') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(line, '$.processed_at'),
                                        '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
             THEN TRY_CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) END AS stamp
  FROM recs WHERE laptop_ID IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY laptop_ID ORDER BY coalesce(stamp, TIMESTAMPTZ '0001-01-01 00:00:00+00') DESC,
                               processing_date DESC, file_key DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY laptop_ID) AS versions
  FROM stamped
)
"""

LATEST_RECORD_PER_PRODUCT_SQL = f"""
WITH {_LANDED_RECORDS}, {_LATEST_RANKED}
SELECT laptop_ID, Company, OpSys, Price_euros, stamp AS processed_at, processing_date, versions
FROM ranked WHERE rn = 1
"""

END_TO_END_REPORTS_SQL = f"""
WITH {_SEED_ELEMENTS},
fields AS (
  SELECT CASE WHEN json_type(elem, '$.Company') = 'VARCHAR' THEN json_extract_string(elem, '$.Company') END AS Company,
         coalesce(json_type(elem, '$.laptop_ID') <> 'NULL', false) AS has_id,
         CASE WHEN json_type(elem, '$.Price_euros') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract_string(elem, '$.Price_euros') AS DOUBLE)
              WHEN json_type(elem, '$.Price_euros') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(elem, '$.Price_euros'),
                                         '\\s*[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\s*')
                THEN CAST(regexp_replace(json_extract_string(elem, '$.Price_euros'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
         END AS Price_euros
  FROM elements
)
SELECT Company, count(*) FILTER (WHERE has_id) AS total_modelos, avg(Price_euros) AS precio_promedio,
       max(Price_euros) AS precio_mas_alto, DATE '2024-05-01' AS fecha_analisis
FROM fields GROUP BY Company
"""

CONVERT_RAW_TO_PARQUET_SQL = f"""
WITH {_LANDED_RECORDS}
SELECT file_key, line_no, processing_date, laptop_ID, Company, OpSys, Price_euros,
  CASE WHEN json_type(line, '$.processed_at') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(line, '$.processed_at'),
                              '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
       THEN TRY_CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) END AS processed_at
FROM recs
"""

BRAND_REPORT_DEDUPLICATED_SQL = f"""
WITH {_LANDED_RECORDS}, {_LATEST_RANKED}
SELECT Company, count(*) AS total_modelos, avg(Price_euros) AS precio_promedio, max(Price_euros) AS precio_mas_alto,
       {_RUN_DATE} AS fecha_analisis
FROM ranked WHERE rn = 1 GROUP BY Company
"""

# Query name -> statement of its expected result.
EXPECTED: dict[str, str] = {
    "brand_price_report": BRAND_PRICE_REPORT_SQL,
    "price_outliers_by_brand": PRICE_OUTLIERS_BY_BRAND_SQL,
    "dead_letter_files_by_hour": DEAD_LETTER_FILES_BY_HOUR_SQL,
    "opsys_price_report": OPSYS_PRICE_REPORT_SQL,
    "daily_brand_report": DAILY_BRAND_REPORT_SQL,
    "daily_report_runs": DAILY_REPORT_RUNS_SQL,
    "brand_report_by_date": BRAND_REPORT_BY_DATE_SQL,
    "opsys_report_by_date": OPSYS_REPORT_BY_DATE_SQL,
    "brand_opsys_price_stats": BRAND_OPSYS_PRICE_STATS_SQL,
    "brand_rank_within_opsys": BRAND_RANK_WITHIN_OPSYS_SQL,
    "brands_above_overall_average": BRANDS_ABOVE_OVERALL_AVERAGE_SQL,
    "top_brands_by_avg_price": TOP_BRANDS_BY_AVG_PRICE_SQL,
    "resolve_price_types": RESOLVE_PRICE_TYPES_SQL,
    "missing_field_audit": MISSING_FIELD_AUDIT_SQL,
    "price_type_audit": PRICE_TYPE_AUDIT_SQL,
    "field_presence_by_date": FIELD_PRESENCE_BY_DATE_SQL,
    "new_fields_by_date": NEW_FIELDS_BY_DATE_SQL,
    "stamp_date_mismatch": STAMP_DATE_MISMATCH_SQL,
    "duplicate_landed_lines": DUPLICATE_LANDED_LINES_SQL,
    "rows_per_partition": ROWS_PER_PARTITION_SQL,
    "brand_spelling_variants": BRAND_SPELLING_VARIANTS_SQL,
    "storage_by_area": STORAGE_BY_AREA_SQL,
    "refresh_raw_partitions": REFRESH_RAW_PARTITIONS_SQL,
    "late_landed_files": LATE_LANDED_FILES_SQL,
    "new_partitions_since_crawl": NEW_PARTITIONS_SINCE_CRAWL_SQL,
    "landed_file_integrity": LANDED_FILE_INTEGRITY_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "daily_price_change_by_brand": DAILY_PRICE_CHANGE_BY_BRAND_SQL,
    "latest_record_per_product": LATEST_RECORD_PER_PRODUCT_SQL,
    "convert_raw_to_parquet": CONVERT_RAW_TO_PARQUET_SQL,
    "brand_report_deduplicated": BRAND_REPORT_DEDUPLICATED_SQL,
}
