-- uses: payout_days
SELECT campaign, report_day, affiliate_id, sum(payout) AS spend, count(*) AS row_count, file_name, landed_at
FROM payout_days
WHERE report_day IS NOT NULL AND affiliate_id IS NOT NULL
GROUP BY campaign, report_day, affiliate_id, file_name, landed_at
QUALIFY row_number() OVER (PARTITION BY campaign, report_day, affiliate_id ORDER BY landed_at DESC, file_name DESC) = 1
