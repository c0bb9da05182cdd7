SELECT epoch_ms(retrieve_time * 1000)::DATE AS retrieve_date, count(*) AS n_rows FROM type_spot GROUP BY ALL
