-- uses: days_to_return
SELECT window_days::INT AS window_days,
       (SELECT count(*) FROM days_to_return WHERE days_to_horizon >= w.window_days) AS labelled_rows,
       (SELECT count(*) FROM days_to_return WHERE days_to_horizon < w.window_days) AS censored_rows,
       (SELECT count(*) FROM days_to_return d
        WHERE w.window_days BETWEEN d.days_to_return AND days_to_horizon) AS returned_rows,
       (SELECT avg(CASE WHEN d.days_to_return <= w.window_days THEN 1 ELSE 0 END) FROM days_to_return d
        WHERE days_to_horizon >= w.window_days) AS return_rate
FROM range(1, 366) w(window_days)
