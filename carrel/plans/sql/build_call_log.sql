SELECT DISTINCT call_id, function_name, if(error IS NULL, 'success', 'error') AS status,
       CASE WHEN error IS NULL THEN sign(elapsed_us) * ((abs(elapsed_us) + 50) // 100) / 10000 END AS execution_time,
       error AS message, ended_at AS created_at
FROM handler_calls
