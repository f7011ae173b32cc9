WITH bad AS (
    SELECT function_name, date_trunc('minute', ended_at) AS minute, count(*) AS calls, count(error) AS errors
    FROM (SELECT DISTINCT * FROM handler_calls)
    GROUP BY ALL
    HAVING 4 * errors >= calls
), starts AS (
    SELECT function_name, minute
    FROM bad
    QUALIFY coalesce(minute > lag(minute) OVER (PARTITION BY function_name ORDER BY minute) + INTERVAL 5 MINUTE, true)
)
SELECT function_name, starts.minute AS first_minute, max(bad.minute) AS last_minute,
       sum(calls)::BIGINT AS calls, sum(errors)::BIGINT AS errors
FROM bad ASOF JOIN starts USING (function_name, minute)
GROUP BY function_name, starts.minute
HAVING sum(errors) >= 3
