-- uses: brand_weekly_totals, affiliate_scorecard
WITH changes AS (
    SELECT b.campaign, b.week_name, s.affiliate_id, p.ncac AS previous_ncac, b.new_conversions AS brand_conversions,
           coalesce(sum(if(s.week_name = b.week_name, s.total_spend, -s.total_spend)), 0) AS spend_change,
           coalesce(sum(if(s.week_name = b.week_name, s.new_conversions, -s.new_conversions)), 0) AS conversions_change
    FROM brand_weekly_totals b
    JOIN brand_weekly_totals p ON p.campaign = b.campaign AND p.week_name = b.week_name - 1
    JOIN affiliate_scorecard s ON s.campaign = b.campaign AND s.week_name BETWEEN p.week_name AND b.week_name
    WHERE b.ncac IS NOT NULL AND p.ncac IS NOT NULL
    GROUP BY ALL
)
SELECT campaign, week_name, affiliate_id, spend_change, conversions_change,
       (spend_change - previous_ncac * conversions_change) / brand_conversions AS contribution
FROM changes
