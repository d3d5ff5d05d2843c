-- uses: payout_days
SELECT campaign, report_day, weekofyear(report_day)::INT AS week, date_trunc('week', report_day)::DATE AS start_date,
       start_date + 6 AS end_date, affiliate_id, affiliate_name, payout AS spend
FROM payout_days
WHERE affiliate_name IS DISTINCT FROM 'test partner'
