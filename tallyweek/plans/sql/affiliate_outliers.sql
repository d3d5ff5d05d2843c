-- uses: classify_affiliates
WITH spread AS (
    SELECT campaign, affiliate_id, avg(ncac) AS mean, stddev_samp(ncac) AS deviation
    FROM classify_affiliates GROUP BY ALL
)
SELECT campaign, week_name, affiliate_id, ncac,
       CASE WHEN deviation >= 0.000001 THEN (ncac - mean) / deviation END AS z_score,
       100 * (ncac - previous_ncac) / nullif(abs(previous_ncac), 0) AS pct_change,
       (round(abs(z_score), 6) >= 2) IS TRUE AS is_outlier, (round(abs(pct_change), 6) >= 20) IS TRUE AS is_big_change
FROM classify_affiliates
JOIN spread USING (campaign, affiliate_id)
WHERE ncac IS NOT NULL
