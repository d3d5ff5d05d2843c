-- uses: payout_table_rewrite
SELECT campaign, week, start_date, end_date, affiliate_id, affiliate_name, coalesce(sum(spend), 0) AS spend
FROM payout_table_rewrite
WHERE spend IS DISTINCT FROM 0 AND report_day IS NOT NULL AND affiliate_id IS NOT NULL AND affiliate_name IS NOT NULL
GROUP BY ALL
