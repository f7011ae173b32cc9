WITH once AS (
    SELECT *, ended_at::DATE AS day, count(error) OVER (PARTITION BY function_name, ended_at::DATE, error) AS alike
    FROM (SELECT DISTINCT * FROM handler_calls)
), days AS (
    SELECT function_name, day, count(*) AS calls, count(error) AS errors,
           list(elapsed_us ORDER BY elapsed_us) FILTER (error IS NULL AND elapsed_us >= 0) AS timed,
           first(error ORDER BY alike DESC, error) AS top_error
    FROM once
    GROUP BY function_name, day
)
SELECT function_name, day, calls, errors, timed[(50 * len(timed) + 99) // 100] AS p50_us,
       timed[(95 * len(timed) + 99) // 100] AS p95_us, top_error
FROM days
