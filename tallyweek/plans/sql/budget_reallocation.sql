-- The total is tried at every level where a source meets a limit, and interpolated between two of them.
-- uses: traffic_source_report
WITH sources AS (
    SELECT campaign, traffic_source, total_spend, new_conversions, ncac, total_spend::DOUBLE AS spend
    FROM traffic_source_report WHERE total_spend > 0 AND new_conversions > 0
), trials AS (
    SELECT campaign, level, sum(least(greatest(level * new_conversions, 0.85 * spend), 1.2 * spend) - spend) AS surplus
    FROM (SELECT DISTINCT campaign, unnest([0.85 * ncac, 1.2 * ncac]) AS level FROM sources)
    JOIN sources USING (campaign)
    GROUP BY ALL
), brackets AS (
    SELECT campaign, max(level) FILTER (surplus <= 0) AS low, arg_max(surplus, level) FILTER (surplus <= 0) AS short,
           min(level) FILTER (surplus > 0) AS high, arg_min(surplus, level) FILTER (surplus > 0) AS spare
    FROM trials GROUP BY campaign
)
SELECT campaign, traffic_source, total_spend, new_conversions,
       least(greatest(level * new_conversions, 0.85 * spend), 1.2 * spend) AS new_budget
FROM sources
JOIN (SELECT campaign, low + (high - low) * short / (short - spare) AS level FROM brackets) USING (campaign)
