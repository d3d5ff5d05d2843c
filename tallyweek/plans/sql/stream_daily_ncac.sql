-- uses: payout_days, daily_attribution_rows
WITH paid AS (
    SELECT campaign, report_day, affiliate_id, sum(payout) AS spend FROM payout_days GROUP BY ALL
), credited AS (
    SELECT campaign, report_day, affiliate_id, sum(transactions_1st_time) AS new_conversions,
           sum(attributed_rev) AS all_revenue
    FROM daily_attribution_rows WHERE broken_rule IS NULL GROUP BY ALL
)
SELECT *, spend::DOUBLE / nullif(new_conversions, 0) AS ncac
FROM paid
JOIN credited USING (campaign, report_day, affiliate_id)
