SELECT function_name, time_bucket(INTERVAL 15 MINUTE, ended_at) - to_minutes(15 * back) AS window_start,
       count(*) AS calls, count(error) AS errors,
       avg(elapsed_us) FILTER (error IS NULL AND elapsed_us >= 0) AS mean_us,
       max(elapsed_us) FILTER (error IS NULL AND elapsed_us >= 0) AS max_us
FROM (SELECT DISTINCT * FROM handler_calls), range(4) quarters(back)
GROUP BY 1, 2
