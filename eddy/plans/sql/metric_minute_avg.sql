-- Per one-minute event-time window: exact sum over count, truncated towards zero.
WITH l AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         string_split(replace(replace(line, '(', ''), ')', ''), ',') AS p
  FROM metric_lines WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[\t\n\x0B\f\r \x{85}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')),
q AS (
  SELECT *, CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS num0,
            CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS et0
  FROM l),
rows AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN num0 IS NOT NULL AND et0 IS NOT NULL THEN et0 ELSE epoch_ms(broker_ts) END AS etime,
         COALESCE(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name,
         CASE WHEN num0 IS NOT NULL AND et0 IS NOT NULL THEN num0 ELSE 0 END AS num,
         NOT (num0 IS NOT NULL AND et0 IS NOT NULL) AS is_malformed
  FROM q),
g AS (SELECT etime::HUGEINT - (((etime % 60000) + 60000) % 60000) AS ws, sum(num::HUGEINT) AS s, count(*) AS n
      FROM rows GROUP BY 1)
SELECT to_timestamp(0) + to_milliseconds((ws + 60000)::BIGINT) AS w_end, (s // n)::BIGINT AS avg_num FROM g
WHERE ws BETWEEN -9223372036854775 AND 9223372036854775 - 60000
