-- uses: export_periods
SELECT campaign, weekofyear(week_start_date)::INT AS week, week_start_date AS start_date, week_end_date AS end_date,
       affiliate_id, regexp_replace(affiliate_name, '[[:space:]]*\(\d+\)', '', 'g') AS affiliate_name, money AS spend
FROM weekly_spend
JOIN export_periods USING (file_name)
WHERE week_name IS NULL AND money IS DISTINCT FROM 0
