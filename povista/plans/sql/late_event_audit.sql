WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id),
g AS (SELECT source, CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag FROM ev)
SELECT source, count(*) AS events, count(*) FILTER (WHERE lag > 86400) AS late_events, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400) / count(*) AS late_share
FROM g GROUP BY source
