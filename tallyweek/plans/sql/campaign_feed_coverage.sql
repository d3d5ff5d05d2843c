-- uses: delivered_files
WITH configured AS (
    SELECT campaign, unnest(networks) AS feed, true AS wanted FROM campaigns
    UNION SELECT campaign, attribution_tool, true FROM campaigns
), delivered AS (
    SELECT campaign, feed, count(DISTINCT file_name) AS names, max(landed_at) AS last_landed_at
    FROM delivered_files GROUP BY ALL
)
SELECT campaign, feed, CASE WHEN names IS NULL THEN 'missing' WHEN wanted THEN 'ok' ELSE 'unexpected' END AS status,
       coalesce(names, 0) AS files, last_landed_at, campaign IN (SELECT campaign FROM campaign_weeks) AS has_calendar
FROM configured
FULL JOIN delivered USING (campaign, feed)
WHERE feed IS NOT NULL
