"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over views named as the source tables (``orders``,
``deliveries``, ``catalog_tables``, ...).  Tests run it next to the Spark job and
compare the results; it is a second, independent statement of the job's rules.
"""

DISCOVERED_TABLES_SQL = """
SELECT s.catalog_name AS table_catalog, s.schema_name AS table_schema, t.table_name, t.table_type
FROM catalog_schemata s
LEFT JOIN catalog_tables t ON t.table_catalog = s.catalog_name AND t.table_schema = s.schema_name
WHERE s.schema_name <> 'INFORMATION_SCHEMA'
"""

DISCOVERED_COLUMNS_SQL = """
WITH found AS (
  SELECT t.table_catalog, t.table_schema, t.table_name
  FROM catalog_tables t JOIN catalog_schemata s
    ON t.table_catalog = s.catalog_name AND t.table_schema = s.schema_name
  WHERE s.schema_name <> 'INFORMATION_SCHEMA'
), pk AS (
  SELECT k.table_catalog, k.table_schema, k.table_name, k.column_name, min(k.ordinal_position) AS pk_position
  FROM catalog_key_usage k
  JOIN catalog_constraints c USING (table_catalog, table_schema, table_name, constraint_name)
  WHERE c.constraint_type = 'PRIMARY KEY'
  GROUP BY ALL
)
SELECT c.table_catalog, c.table_schema, c.table_name, c.column_name, c.ordinal_position, c.data_type,
       c.is_nullable = 'YES' AS nullable, pk.pk_position
FROM catalog_columns c
LEFT JOIN pk USING (table_catalog, table_schema, table_name, column_name)
WHERE EXISTS (SELECT 1 FROM found f WHERE f.table_catalog = c.table_catalog
              AND f.table_schema = c.table_schema AND f.table_name = c.table_name)
"""

KEYLESS_BASE_TABLES_SQL = """
SELECT t.table_catalog, t.table_schema, t.table_name,
       (SELECT count(*) FROM catalog_columns c WHERE c.table_catalog = t.table_catalog
        AND c.table_schema = t.table_schema AND c.table_name = t.table_name) AS n_columns
FROM catalog_tables t JOIN catalog_schemata s
  ON t.table_catalog = s.catalog_name AND t.table_schema = s.schema_name
WHERE s.schema_name <> 'INFORMATION_SCHEMA' AND t.table_type = 'BASE TABLE'
  AND NOT EXISTS (SELECT 1 FROM catalog_constraints k WHERE k.constraint_type = 'PRIMARY KEY'
                  AND k.table_catalog = t.table_catalog AND k.table_schema = t.table_schema
                  AND k.table_name = t.table_name)
"""

PRIMARY_KEY_COLUMNS_SQL = """
SELECT c.table_catalog, c.table_schema, c.table_name, c.constraint_name,
       coalesce((SELECT list(k.column_name ORDER BY k.ordinal_position) FROM catalog_key_usage k
                 WHERE k.table_catalog = c.table_catalog AND k.table_schema = c.table_schema
                   AND k.table_name = c.table_name AND k.constraint_name = c.constraint_name), []) AS key_columns
FROM (SELECT DISTINCT table_catalog, table_schema, table_name, constraint_name FROM catalog_constraints
      WHERE constraint_type = 'PRIMARY KEY' AND table_schema <> 'INFORMATION_SCHEMA') c
"""

FINAL_LOAD_STATES_SQL = """
SELECT target_id, load_id, any_value(run_id) AS run_id, any_value(stream_id) AS stream_id,
       any_value(batch_seq) AS batch_seq, any_value(epoch) AS epoch, any_value(mode) AS mode,
       CASE WHEN bool_or(state = 'committed') THEN 'committed'
            WHEN bool_or(state = 'failed') THEN 'failed' ELSE 'staged' END AS state,
       max(row_count) FILTER (WHERE state = 'committed') AS row_count,
       count(*) AS entries
FROM load_log GROUP BY target_id, load_id
"""

LOAD_HISTORY_SQL = """
WITH f AS (""" + FINAL_LOAD_STATES_SQL + """)
SELECT t.target_id,
       count(f.load_id) FILTER (WHERE f.state = 'committed') AS committed,
       count(f.load_id) FILTER (WHERE f.state = 'failed') AS failed,
       count(f.load_id) FILTER (WHERE f.state = 'staged') AS staged,
       coalesce(sum(f.row_count) FILTER (WHERE f.state = 'committed'), 0)::BIGINT AS rows_committed
FROM targets t LEFT JOIN f USING (target_id)
GROUP BY t.target_id
"""

TARGET_FRESHNESS_SQL = """
WITH d AS (SELECT target_id, max(delivered_at) AS last_delivered FROM deliveries GROUP BY 1),
     c AS (SELECT target_id, max(logged_at) AS last_committed FROM load_log WHERE state = 'committed' GROUP BY 1)
SELECT t.target_id, d.last_delivered, c.last_committed,
       floor((epoch_us(d.last_delivered) - epoch_us(c.last_committed)) / 1000000)::BIGINT AS lag_seconds
FROM targets t LEFT JOIN d USING (target_id) LEFT JOIN c USING (target_id)
"""

DELIVERY_SUMMARY_SQL = """
SELECT target_id, count(*) AS rows,
       count(DISTINCT (run_id, stream_id, batch_seq, attempt)) AS deliveries,
       count(DISTINCT (run_id, stream_id, batch_seq)) AS batches,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM deliveries GROUP BY target_id
"""

STORED_KEY_BATCHES_SQL = """
SELECT coalesce(floor(record_key / 1000000.0)::BIGINT + 1, 1) AS batch_no, count(*) AS rows,
       min(record_key) AS min_key, max(record_key) AS max_key
FROM target_rows GROUP BY 1
"""

ORDER_KEY_BATCHES_SQL = """
SELECT coalesce(floor(o_orderkey / 4000.0)::BIGINT + 1, 1) AS batch_no, count(*) AS rows,
       min(o_orderkey) AS min_key, max(o_orderkey) AS max_key
FROM orders GROUP BY 1
"""

ORDER_PRICE_OVERFLOW_SQL = """
SELECT count(*) AS rows_total,
       count(*) FILTER (WHERE abs(round(o_totalprice, 2)) >= 100000) AS rows_overflow,
       count(*) FILTER (WHERE o_totalprice IS NULL) AS rows_null
FROM orders
"""

ROLE_MAP_COLLISIONS_SQL = """
SELECT conv_id, count(*) AS n_rows, count(DISTINCT role) AS n_roles
FROM conversations GROUP BY conv_id HAVING count(*) > count(DISTINCT role)
"""

HOLD_SECONDS_SQL = """
SELECT delivery_id, attempt, row_num, (hold_us::DECIMAL(38,0) / 1000000)::DECIMAL(38,6) AS hold_seconds
FROM deliveries
"""

ORDER_CONTENT_FINGERPRINT_SQL = """
SELECT count(*) AS rows,
       sum(('0x' || substr(sha256(o_orderkey::VARCHAR || '|' || coalesce(o_orderstatus, '')), 1, 15))::BIGINT)
         ::DECIMAL(38,0) AS content_sum
FROM orders
"""

DAILY_COUNTS_SQL = """
WITH per AS (
  SELECT target_id, run_id, stream_id, batch_seq, attempt, event_date, count(*) AS n
  FROM deliveries WHERE event_date IS NOT NULL GROUP BY ALL
), keys AS (SELECT DISTINCT target_id, run_id, stream_id, batch_seq, attempt FROM deliveries)
SELECT k.target_id, k.run_id, k.stream_id, k.batch_seq, k.attempt,
       '{' || coalesce(string_agg('"' || strftime(p.event_date, '%Y-%m-%d') || '":' || p.n, ','
                                  ORDER BY p.event_date), '') || '}' AS counts_json
FROM keys k LEFT JOIN per p USING (target_id, run_id, stream_id, batch_seq, attempt)
GROUP BY ALL
"""

PENDING_BATCHES_SQL = """
WITH d AS (
  SELECT target_id, run_id, stream_id, batch_seq, attempt, min(delivered_at) AS at, count(*) AS n
  FROM deliveries GROUP BY ALL
), e AS (
  SELECT d.*, CASE WHEN t.write_mode = 'truncate_insert'
                   THEN sum(CASE WHEN d.batch_seq = 1 THEN 1 ELSE 0 END) OVER (
                        PARTITION BY d.target_id, d.run_id, d.stream_id
                        ORDER BY d.at, d.batch_seq, d.attempt ROWS UNBOUNDED PRECEDING) - 1
                   ELSE 0 END AS epoch
  FROM d LEFT JOIN targets t USING (target_id)
)
SELECT target_id, run_id, stream_id, batch_seq, epoch, count(DISTINCT attempt) AS deliveries,
       arg_max(n, attempt) AS rows
FROM e
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.state = 'committed' AND l.target_id = e.target_id
                  AND l.run_id = e.run_id AND l.stream_id = e.stream_id AND l.batch_seq = e.batch_seq
                  AND l.epoch = e.epoch)
GROUP BY ALL
"""

LINEITEM_CONFORMED_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber::BIGINT AS l_linenumber, l_quantity, l_extendedprice,
       l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate
FROM lineitem
"""

ORDERS_UPSERT_STATUS_SQL = """
WITH t AS (SELECT o_orderkey, o_orderstatus FROM orders WHERE o_orderkey % 3 <> 0),
     b AS (SELECT o_orderkey, 'U' AS o_orderstatus FROM orders WHERE o_orderkey % 2 = 0),
     r AS (SELECT o_orderstatus FROM t WHERE o_orderkey NOT IN (SELECT o_orderkey FROM b)
           UNION ALL SELECT o_orderstatus FROM b)
SELECT o_orderstatus, count(*) AS order_count FROM r GROUP BY 1
"""

ORDERS_UPSERT_COUNTS_SQL = """
WITH t AS (SELECT o_orderkey FROM orders WHERE o_orderkey % 3 <> 0),
     b AS (SELECT o_orderkey FROM orders WHERE o_orderkey % 2 = 0)
SELECT (SELECT count(*) FROM t WHERE o_orderkey IN (SELECT o_orderkey FROM b)) AS updated,
       (SELECT count(*) FROM b WHERE o_orderkey NOT IN (SELECT o_orderkey FROM t)) AS inserted,
       (SELECT count(*) FROM t) + (SELECT count(*) FROM b WHERE o_orderkey NOT IN (SELECT o_orderkey FROM t))
         AS total
"""

DOCUMENTS_NEW_ROWS_SQL = """
SELECT DISTINCT b.text, b.lang FROM documents b
WHERE NOT (b.doc_id < 500)
  AND NOT EXISTS (SELECT 1 FROM documents t WHERE t.doc_id < 500
                  AND t.text IS NOT DISTINCT FROM b.text AND t.lang IS NOT DISTINCT FROM b.lang)
"""

EVENTS_REPLAY_SQL = """
SELECT (event_id % 4 + 1)::BIGINT AS batch_seq, count(*) AS rows_loaded FROM events GROUP BY 1
"""

# Delivered columns that can be named in a target's settings (all but the nested ones as text).
_DELIVERY_COLUMNS = [
    "delivery_id", "target_id", "run_id", "stream_id", "batch_seq", "attempt", "row_num", "delivered_at",
    "record_key", "region_code", "status", "amount", "counter_u64", "score", "ratio", "event_time", "local_time",
    "event_date", "hold_us", "blob", "note", "props", "tags", "attrs", "geo", "lines",
]
_NESTED = {"tags", "attrs", "geo", "lines"}

NOT_NULL_VIOLATIONS_SQL = """
WITH w AS (SELECT DISTINCT target_id, unnest(not_null_cols) AS column_name FROM targets)
SELECT w.target_id, w.column_name,
       (SELECT count(*) FROM deliveries d WHERE d.target_id = w.target_id
          AND CASE w.column_name """ + " ".join(f"WHEN '{c}' THEN d.{c} IS NULL" for c in _DELIVERY_COLUMNS) + """
              ELSE false END) AS null_rows
FROM w
"""

BATCH_KEY_CONFLICTS_SQL = """
WITH t AS (SELECT target_id, conflict_keys FROM targets
           WHERE write_mode IN ('upsert', 'insert') AND conflict_keys IS NOT NULL),
d AS (SELECT DISTINCT ON (d.target_id, d.delivery_id, d.attempt) d.*, t.conflict_keys
      FROM deliveries d JOIN t USING (target_id)),
k AS (SELECT target_id, run_id, stream_id, batch_seq, attempt,
             list_transform(conflict_keys, lambda n: CASE n """ + " ".join(
    f"WHEN '{c}' THEN {c}::VARCHAR" for c in _DELIVERY_COLUMNS if c not in _NESTED) + """ END) AS parts
      FROM d)
SELECT target_id, run_id, stream_id, batch_seq, attempt, array_to_string(parts, '|') AS key_text, count(*) AS rows
FROM k WHERE len(list_filter(parts, lambda x: x IS NULL)) = 0
GROUP BY ALL HAVING count(*) > 1
"""

DECIMAL_TIERS_SQL = """
WITH d AS (
  SELECT d.target_id, d.amount::VARCHAR AS a, t.amount_precision AS p, t.amount_scale AS s
  FROM deliveries d JOIN targets t USING (target_id) WHERE d.amount IS NOT NULL
), f AS (
  SELECT target_id,
         regexp_full_match(coalesce(substr(split_part(a, '.', 2), s + 1), ''), '0*')
           AND length(ltrim(split_part(ltrim(a, '-'), '.', 1), '0')) <= p - s AS fits
  FROM d
)
SELECT t.target_id,
       CASE WHEN p < 1 OR s > p THEN NULL
            WHEN p <= 38 AND s <= 9 AND p - s <= 29 THEN 'NUMERIC(' || p || ', ' || s || ')'
            WHEN p <= 76 AND s <= 38 AND p - s <= 38 THEN 'BIGNUMERIC(' || p || ', ' || s || ')' END AS declared_type,
       CASE WHEN p < 1 OR s > p THEN 'invalid shape'
            WHEN (p <= 38 AND s <= 9 AND p - s <= 29) OR (p <= 76 AND s <= 38 AND p - s <= 38) THEN NULL
            ELSE 'no lossless type' END AS reason,
       count(*) FILTER (WHERE f.fits) AS rows_fit,
       count(*) FILTER (WHERE NOT f.fits) AS rows_lost
FROM (SELECT target_id, amount_precision AS p, amount_scale AS s FROM targets) t
LEFT JOIN f USING (target_id)
GROUP BY ALL
"""

_DISCOVERED_COLUMN_ROWS = """
  SELECT c.* FROM catalog_columns c
  WHERE EXISTS (SELECT 1 FROM catalog_tables t JOIN catalog_schemata s
                  ON t.table_catalog = s.catalog_name AND t.table_schema = s.schema_name
                WHERE s.schema_name <> 'INFORMATION_SCHEMA' AND t.table_catalog = c.table_catalog
                  AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
"""

_TYPED_COLUMNS = """
WITH c AS (""" + _DISCOVERED_COLUMN_ROWS + """),
dec AS (
  SELECT c.*,
         CASE WHEN data_type IN ('NUMERIC', 'DECIMAL') THEN 38
              WHEN data_type IN ('BIGNUMERIC', 'BIGDECIMAL') THEN 76
              WHEN regexp_full_match(data_type, '(NUMERIC|DECIMAL|BIGNUMERIC|BIGDECIMAL)\\(\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)?\\)')
                THEN regexp_extract(data_type, '\\(\\s*([0-9]+)', 1)::INT END AS p,
         CASE WHEN data_type IN ('NUMERIC', 'DECIMAL') THEN 9
              WHEN data_type IN ('BIGNUMERIC', 'BIGDECIMAL') THEN 38
              WHEN regexp_full_match(data_type, '(NUMERIC|DECIMAL|BIGNUMERIC|BIGDECIMAL)\\(\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)?\\)')
                THEN coalesce(nullif(regexp_extract(data_type, ',\\s*([0-9]+)\\s*\\)', 1), '')::INT, 0) END AS s
  FROM c
), typed AS (
  SELECT dec.*,
         CASE WHEN data_type IN ('INT64', 'INT', 'SMALLINT', 'INTEGER', 'BIGINT', 'TINYINT', 'BYTEINT') THEN 'bigint'
              WHEN data_type IN ('FLOAT64', 'FLOAT') THEN 'double'
              WHEN data_type IN ('BOOL', 'BOOLEAN') THEN 'boolean'
              WHEN data_type IN ('STRING', 'GEOGRAPHY', 'INTERVAL', 'TIME', 'JSON')
                OR regexp_full_match(data_type, 'STRING\\(\\s*[0-9]+\\s*\\)')
                OR regexp_full_match(data_type, '(ARRAY|STRUCT|RANGE)<.*>') THEN 'string'
              WHEN data_type = 'BYTES' OR regexp_full_match(data_type, 'BYTES\\(\\s*[0-9]+\\s*\\)') THEN 'binary'
              WHEN data_type = 'DATE' THEN 'date'
              WHEN data_type = 'DATETIME' THEN 'timestamp_ntz'
              WHEN data_type = 'TIMESTAMP' THEN 'timestamp'
              WHEN p IS NOT NULL THEN CASE WHEN p <= 38 THEN 'decimal(' || p || ',' || s || ')' ELSE 'string' END
         END AS spark_type
  FROM dec
), planned AS (
  SELECT typed.*,
         CASE WHEN spark_type IS NULL THEN NULL
              WHEN data_type = 'TIME' THEN 'TIME'
              WHEN p IS NOT NULL THEN
                CASE WHEN p < 1 OR s > p THEN NULL
                     WHEN p <= 38 AND s <= 9 AND p - s <= 29 THEN 'NUMERIC(' || p || ', ' || s || ')'
                     WHEN p <= 76 AND s <= 38 AND p - s <= 38 THEN 'BIGNUMERIC(' || p || ', ' || s || ')' END
              ELSE CASE spark_type WHEN 'bigint' THEN 'INT64' WHEN 'double' THEN 'FLOAT64' WHEN 'boolean' THEN 'BOOL'
                                   WHEN 'binary' THEN 'BYTES' WHEN 'date' THEN 'DATE'
                                   WHEN 'timestamp_ntz' THEN 'DATETIME' WHEN 'timestamp' THEN 'TIMESTAMP'
                                   ELSE 'STRING' END
         END AS target_type,
         CASE WHEN spark_type IS NULL THEN 'unknown type'
              WHEN data_type = 'TIME' THEN NULL
              WHEN p IS NOT NULL THEN
                CASE WHEN p < 1 OR s > p THEN 'invalid shape'
                     WHEN (p <= 38 AND s <= 9 AND p - s <= 29) OR (p <= 76 AND s <= 38 AND p - s <= 38) THEN NULL
                     ELSE 'no lossless type' END
         END AS reason
  FROM typed
)
"""

SOURCE_TYPE_MAP_SQL = _TYPED_COLUMNS + """
SELECT table_catalog, table_schema, table_name, column_name, data_type, spark_type, spark_type IS NOT NULL AS is_known
FROM planned
"""

MIGRATION_PLAN_SQL = _TYPED_COLUMNS + """
SELECT table_catalog, table_schema, table_name, column_name, target_type, reason FROM planned
"""

TYPE_INVENTORY_SQL = _TYPED_COLUMNS + """
SELECT table_catalog, table_schema, spark_type, count(*) AS columns, count(DISTINCT table_name) AS tables
FROM planned GROUP BY ALL
"""

UNLOADABLE_COLUMNS_SQL = _TYPED_COLUMNS + """
SELECT table_catalog, table_schema, table_name, list(column_name ORDER BY ordinal_position) AS columns,
       list(DISTINCT reason ORDER BY reason) AS reasons
FROM planned WHERE reason IS NOT NULL GROUP BY ALL
"""

_KEY_TEXT_CASES = " ".join(f"WHEN '{c}' THEN {c}::VARCHAR" for c in _DELIVERY_COLUMNS if c not in _NESTED)
_NULL_CASES = " ".join(f"WHEN '{c}' THEN d.{c} IS NULL" for c in _DELIVERY_COLUMNS)

_REASONED_ROWS = """
WITH d AS (
  SELECT d.*, t.amount_precision AS p, t.amount_scale AS s, t.not_null_cols, d.amount::VARCHAR AS a
  FROM deliveries d LEFT JOIN targets t USING (target_id)
), r AS (
  SELECT target_id, delivery_id, attempt, row_num,
         list_sort(list_distinct(list_filter(
           [CASE WHEN counter_u64 >= 9223372036854775808 THEN 'counter_u64: overflow' END,
            CASE WHEN amount IS NOT NULL AND NOT (
                   regexp_full_match(coalesce(substr(split_part(a, '.', 2), s + 1), ''), '0*')
                   AND length(ltrim(split_part(ltrim(a, '-'), '.', 1), '0')) <= p - s)
                 THEN 'amount: does not fit' END]
           || list_transform(list_filter(coalesce(not_null_cols, []), lambda n: CASE n """ + _NULL_CASES + """ ELSE false END),
                             lambda n: n || ': not null'),
           lambda x: x IS NOT NULL))) AS reasons
  FROM d
)
"""

REJECTED_ROWS_SQL = _REASONED_ROWS + """
SELECT target_id, delivery_id, attempt, row_num, reasons FROM r WHERE len(reasons) > 0
"""

REJECT_SUMMARY_SQL = _REASONED_ROWS + """
SELECT target_id, reason, count(*) AS rows FROM (SELECT target_id, unnest(reasons) AS reason FROM r) GROUP BY ALL
"""

LATEST_PER_KEY_SQL = """
WITH t AS (SELECT target_id, conflict_keys FROM targets WHERE conflict_keys IS NOT NULL),
k AS (
  SELECT d.*, list_transform(t.conflict_keys, lambda n: CASE n """ + _KEY_TEXT_CASES + """ END) AS parts
  FROM deliveries d JOIN t USING (target_id)
), f AS (SELECT *, len(list_filter(parts, lambda x: x IS NULL)) > 0 AS null_key FROM k)
SELECT target_id, run_id, stream_id, batch_seq, attempt, row_num, delivery_id, record_key, region_code
FROM (SELECT *, row_number() OVER (PARTITION BY target_id, run_id, stream_id, batch_seq, attempt, parts
                                   ORDER BY row_num DESC) AS rn
      FROM f WHERE NOT null_key)
WHERE rn = 1
UNION ALL
SELECT target_id, run_id, stream_id, batch_seq, attempt, row_num, delivery_id, record_key, region_code
FROM f WHERE null_key
"""

_CONTENT_COLUMNS = [c for c in _DELIVERY_COLUMNS if c not in ("attempt", "delivered_at")]

_DELIVERY_CONTENTS = """
  SELECT target_id, run_id, stream_id, batch_seq, attempt, min(delivered_at) AS first_at, count(*) AS n,
         sum(hash((""" + ", ".join(_CONTENT_COLUMNS) + """))::HUGEINT) AS h
  FROM deliveries GROUP BY target_id, run_id, stream_id, batch_seq, attempt
"""

REDELIVERIES_SQL = """
WITH per AS (""" + _DELIVERY_CONTENTS + """)
SELECT target_id, run_id, stream_id, batch_seq, count(DISTINCT attempt) AS deliveries,
       count(DISTINCT (n, h)) AS contents, max(n) AS rows_max
FROM per GROUP BY ALL HAVING count(DISTINCT attempt) >= 2
"""

APPEND_TARGETS_SQL = """
WITH d AS (
  SELECT d.*, t.amount_precision AS p, t.amount_scale AS s, t.not_null_cols, d.amount::VARCHAR AS a
  FROM deliveries d JOIN targets t USING (target_id) WHERE t.write_mode = 'append'
), accepted AS (
  SELECT * FROM d
  WHERE NOT coalesce(counter_u64 >= 9223372036854775808, false)
    AND (amount IS NULL OR (regexp_full_match(coalesce(substr(split_part(a, '.', 2), s + 1), ''), '0*')
                            AND length(ltrim(split_part(ltrim(a, '-'), '.', 1), '0')) <= p - s))
    AND len(list_filter(coalesce(not_null_cols, []), lambda n: CASE n """ + " ".join(
    f"WHEN '{c}' THEN {c} IS NULL" for c in _DELIVERY_COLUMNS) + """ ELSE false END)) = 0
), per AS (""" + _DELIVERY_CONTENTS + """), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id, run_id, stream_id, batch_seq, n, h
                                              ORDER BY first_at, run_id, stream_id, batch_seq, attempt) AS rn
                FROM per)
  WHERE rn = 1
)
SELECT target_id, record_key, region_code, status, amount, counter_u64, event_time, note
FROM target_rows WHERE target_id IN (SELECT target_id FROM targets WHERE write_mode = 'append')
UNION ALL
SELECT a.target_id, a.record_key, a.region_code, a.status, a.amount, a.counter_u64::BIGINT, a.event_time, a.note
FROM accepted a JOIN firsts f USING (target_id, run_id, stream_id, batch_seq, attempt)
"""


def _accepted_rows(mode: str) -> str:
    """Delivered rows of ``mode`` targets that pass every loadability check."""
    return """
  SELECT d.* FROM (SELECT d.*, t.amount_precision AS p, t.amount_scale AS s, t.not_null_cols,
                          d.amount::VARCHAR AS a
                   FROM deliveries d JOIN targets t USING (target_id) WHERE t.write_mode = '""" + mode + """') d
  WHERE NOT coalesce(counter_u64 >= 9223372036854775808, false)
    AND (amount IS NULL OR (regexp_full_match(coalesce(substr(split_part(a, '.', 2), s + 1), ''), '0*')
                            AND length(ltrim(split_part(ltrim(a, '-'), '.', 1), '0')) <= p - s))
    AND len(list_filter(coalesce(not_null_cols, []), lambda n: CASE n """ + " ".join(
        f"WHEN '{c}' THEN {c} IS NULL" for c in _DELIVERY_COLUMNS) + """ ELSE false END)) = 0
"""


FULL_REFRESH_TARGETS_SQL = """
WITH accepted AS (""" + _accepted_rows("truncate_insert") + """),
per AS (""" + _DELIVERY_CONTENTS + """),
refresh AS (SELECT per.* FROM per JOIN targets t USING (target_id) WHERE t.write_mode = 'truncate_insert'),
starts AS (SELECT target_id, max((first_at, run_id, stream_id, batch_seq, attempt)) AS l
           FROM refresh WHERE batch_seq = 1 GROUP BY target_id),
eligible AS (SELECT r.* FROM refresh r LEFT JOIN starts s USING (target_id)
             WHERE s.l IS NULL OR (r.first_at, r.run_id, r.stream_id, r.batch_seq, r.attempt) >= s.l),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id, run_id, stream_id, batch_seq, n, h
                                              ORDER BY first_at, run_id, stream_id, batch_seq, attempt) AS rn
                 FROM eligible)
  WHERE rn = 1
)
SELECT target_id, record_key, region_code, status, amount, counter_u64, event_time, note
FROM target_rows
WHERE target_id IN (SELECT target_id FROM targets WHERE write_mode = 'truncate_insert')
  AND target_id NOT IN (SELECT target_id FROM starts)
UNION ALL
SELECT a.target_id, a.record_key, a.region_code, a.status, a.amount, a.counter_u64::BIGINT, a.event_time, a.note
FROM accepted a JOIN firsts f USING (target_id, run_id, stream_id, batch_seq, attempt)
"""
