-- Every distinct topic position decoded: status, op, log position and typed order fields.
WITH positions AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), texts AS (
    SELECT *, try(decode("value")) AS txt, try(decode("key")) AS key_txt FROM positions
), objects AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     AND json_type(txt, '$.payload') = 'OBJECT' THEN txt END AS js
    FROM texts
), rows_ AS (
    SELECT *,
           CASE WHEN json_type(js, '$.payload.after') = 'OBJECT' THEN json_extract(js, '$.payload.after')
                WHEN json_type(js, '$.payload.before') = 'OBJECT' THEN json_extract(js, '$.payload.before') END AS r
    FROM objects
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN "value" IS NULL THEN 'tombstone' WHEN js IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
       json_extract_string(js, '$.payload.op') AS op,
       try_cast(json_extract_string(js, '$.payload.ts_ms') AS BIGINT) AS source_ts_ms,
       try_cast(json_extract_string(js, '$.payload.source.lsn') AS BIGINT) AS lsn,
       try_cast(json_extract_string(js, '$.payload.source.ts_ms') AS BIGINT) AS commit_ms,
       CASE WHEN js IS NOT NULL THEN try_cast(json_extract_string(r, '$.order_id') AS BIGINT)
            ELSE try_cast(json_extract_string(CASE WHEN json_valid(key_txt) THEN key_txt END, '$.order_id') AS BIGINT)
       END AS order_id,
       try_cast(json_extract_string(r, '$.product_id') AS BIGINT) AS product_id,
       try_cast(json_extract_string(r, '$.quantity') AS INTEGER) AS quantity,
       try_cast(json_extract_string(r, '$.total_amount') AS DOUBLE) AS total_amount,
       CAST(make_timestamp(try_cast(json_extract_string(r, '$.order_timestamp') AS BIGINT)) AS TIMESTAMPTZ)
           AS order_timestamp,
       CAST(try_cast(json_extract_string(r, '$.total_amount') AS DECIMAL(38, 18)) AS DECIMAL(10, 2))
           AS total_amount_exact
FROM rows_
