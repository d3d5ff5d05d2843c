-- uses: channel_weekly_metrics
SELECT campaign, channel, count(*) AS weeks, regr_slope(ln(new_customers), ln(spend)) AS elasticity,
       avg(spend::DOUBLE) AS mean_spend,
       exp(regr_intercept(ln(new_customers), ln(spend)) + elasticity * ln(mean_spend)) AS expected_customers,
       expected_customers * pow(1.2, elasticity) AS customers_at_120_pct
FROM channel_weekly_metrics
WHERE spend > 0 AND new_customers > 0
GROUP BY campaign, channel
HAVING count(*) >= 3 AND count(DISTINCT spend) >= 2
