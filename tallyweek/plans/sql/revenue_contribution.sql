-- uses: affiliate_scorecard
SELECT *, (row_number() OVER ranking)::INT AS place,
       100 * all_revenue::DOUBLE / nullif(sum(all_revenue) OVER brand, 0) AS revenue_pct,
       100 * (sum(all_revenue) OVER ranking)::DOUBLE / nullif(sum(all_revenue) OVER brand, 0) AS cumulative_pct
FROM (SELECT campaign, affiliate_id, coalesce(sum(all_revenue), 0) AS all_revenue FROM affiliate_scorecard GROUP BY ALL)
WINDOW brand AS (PARTITION BY campaign),
       ranking AS (PARTITION BY campaign ORDER BY all_revenue DESC, affiliate_id NULLS LAST)
