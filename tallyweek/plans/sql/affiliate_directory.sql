-- uses: named_spend_rows, source_labels
WITH uses AS (
    SELECT affiliate_id, name, count(*) AS n FROM named_spend_rows WHERE identifying GROUP BY ALL
), usual_names AS (
    SELECT affiliate_id, first(name ORDER BY n DESC, name) AS affiliate_name FROM uses GROUP BY affiliate_id
), activity AS (
    SELECT affiliate_id, count(DISTINCT campaign) AS brands, sum(money) AS spend FROM named_spend_rows GROUP BY ALL
)
SELECT affiliate_id, affiliate_name, traffic_source, coalesce(labels, 0) AS labels, coalesce(brands, 0) AS campaigns,
       coalesce(spend, 0) AS total_spend
FROM activity
LEFT JOIN usual_names USING (affiliate_id)
FULL JOIN source_labels USING (affiliate_id)
