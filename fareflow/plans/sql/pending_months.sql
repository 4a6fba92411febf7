WITH files AS (
    SELECT string_split(file_path, '/')[-2] AS folder, string_split(file_path, '/')[-1] AS file_name, size_bytes
    FROM landing_files
),
data_files AS (
    SELECT right(folder, 7) AS ingest_month, string_split(file_name, '.')[-1] AS file_format, size_bytes
    FROM files
    WHERE size_bytes > 0
        AND regexp_full_match(folder, 'ingest_month=\d{4}-(0[1-9]|1[0-2])')
        AND (file_name LIKE '%.parquet' OR file_name LIKE '%.csv')
        AND file_name[1] NOT IN ('.', '_')
)
SELECT ingest_month, file_format, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM data_files
WHERE ingest_month NOT IN (SELECT ingest_month FROM raw_trips)
GROUP BY ingest_month, file_format
QUALIFY file_format = max(file_format) OVER (PARTITION BY ingest_month)
