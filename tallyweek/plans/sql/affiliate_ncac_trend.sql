-- uses: affiliate_scorecard
SELECT campaign, affiliate_id, count(*) AS weeks, regr_slope(ncac, week_name) AS slope, max(week_name) + 1 AS next_week,
       regr_intercept(ncac, week_name) + slope * next_week AS projected_ncac
FROM affiliate_scorecard
WHERE affiliate_id IS NOT NULL AND ncac IS NOT NULL
GROUP BY campaign, affiliate_id
HAVING count(*) >= 3
