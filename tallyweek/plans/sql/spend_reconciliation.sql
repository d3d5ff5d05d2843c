-- uses: weekly_spend_feed, payout_days, affiliate_scorecard
WITH outcomes AS (
    SELECT campaign, 'weekly_spend' AS feed, spend,
           CASE WHEN week_start_date IS NULL THEN 'no_period'
                WHEN NOT EXISTS (FROM campaign_weeks w WHERE w.campaign = r.campaign
                                 AND w.week_start_date = r.week_start_date AND w.week_end_date = r.week_end_date)
                    THEN 'outside_calendar'
                WHEN affiliate_id IS NULL THEN 'no_affiliate'
                WHEN NOT EXISTS (FROM affiliate_scorecard s WHERE s.campaign = r.campaign
                                 AND s.affiliate_id = r.affiliate_id
                                 AND s.week_start_date = r.week_start_date AND s.week_end_date = r.week_end_date)
                    THEN 'unattributed'
                ELSE 'scored' END AS outcome
    FROM weekly_spend_feed r
    UNION ALL
    SELECT campaign, 'daily_payouts', payout,
           CASE WHEN report_day IS NULL THEN 'no_period'
                WHEN NOT EXISTS (FROM campaign_weeks w WHERE w.campaign = r.campaign
                                 AND report_day BETWEEN week_start_date AND week_end_date)
                    THEN 'outside_calendar'
                WHEN affiliate_id IS NULL THEN 'no_affiliate'
                WHEN NOT EXISTS (FROM affiliate_scorecard s WHERE s.campaign = r.campaign
                                 AND s.affiliate_id = r.affiliate_id
                                 AND report_day BETWEEN week_start_date AND week_end_date)
                    THEN 'unattributed'
                ELSE 'scored' END
    FROM payout_days r
)
SELECT campaign, feed, outcome, count(*) AS row_count, coalesce(sum(spend), 0) AS amount FROM outcomes GROUP BY ALL
