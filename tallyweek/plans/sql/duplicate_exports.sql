WITH lines AS (
    SELECT 'weekly_spend' AS feed, campaign, file_name, landed_at, money,
           [affiliate_id, affiliate_name, money::VARCHAR] AS line
    FROM weekly_spend
    UNION ALL
    SELECT 'daily_payouts', campaign, file_name, landed_at, payout,
           [report_date, network_affiliate_id, affiliate_name, payout::VARCHAR]
    FROM daily_payouts
    UNION ALL
    SELECT 'tiered_attribution', campaign, file_name, landed_at, revenue,
           [tier_1, tier_2, tier_3, conversions::VARCHAR, revenue::VARCHAR]
    FROM tiered_attribution
    UNION ALL
    SELECT 'daily_attribution', campaign, file_name, landed_at, attributed_rev,
           [report_date, campaign_id, platform, transactions::VARCHAR, transactions_1st_time::VARCHAR,
            attributed_rev::VARCHAR, attributed_rev_1st_time::VARCHAR]
    FROM daily_attribution
), files AS (
    SELECT feed, campaign, file_name, min(landed_at) AS arrived, count(*) AS row_count,
           coalesce(sum(money), 0) AS amount,
           list_sort(list(DISTINCT to_json(line)::VARCHAR)) AS content
    FROM lines GROUP BY feed, campaign, file_name
)
SELECT feed, campaign, file_name,
       first_value(file_name) OVER (PARTITION BY feed, campaign, content ORDER BY arrived, file_name)
           AS original_file_name,
       row_count, amount
FROM files
QUALIFY file_name <> original_file_name
