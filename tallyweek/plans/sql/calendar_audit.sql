SELECT *, (week_end_date - week_start_date + 1)::INT AS length_days,
       (week_start_date - lag(week_end_date) OVER (PARTITION BY campaign ORDER BY week_name) - 1)::INT AS gap_days
FROM campaign_weeks
QUALIFY length_days <> 7 OR gap_days <> 0
