WITH weeks AS (
    SELECT campaign, affiliate_id, week_no, sum(hits)::BIGINT AS hits,
           coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM affiliate_traffic
    WHERE week_no IS NOT NULL AND affiliate_id IS NOT NULL AND hits IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT campaign, affiliate_id, median(hits::DOUBLE) AS median_hits FROM weeks GROUP BY ALL
)
SELECT *, hits / median_hits AS spike_factor
FROM weeks
JOIN usual USING (campaign, affiliate_id)
WHERE median_hits > 0 AND hits >= 10 * median_hits
