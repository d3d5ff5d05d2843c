-- Each affiliate's least traffic-source label and its number of different labels.
SELECT affiliate_id, min(traffic_source) AS traffic_source, count(DISTINCT traffic_source) AS labels
FROM traffic_sources
GROUP BY affiliate_id
