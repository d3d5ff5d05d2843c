-- uses: affiliate_scorecard
WITH labelled AS (
    SELECT *, translate(traffic_source, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ+', 'abcdefghijklmnopqrstuvwxyz,') AS label,
           list_distinct([nullif(trim(piece, ' '), '') FOR piece IN string_split(label, ',')]) AS pieces,
           if(len(pieces) > 0, pieces, ['unknown']) AS media
    FROM affiliate_scorecard
), sums AS (
    SELECT campaign, medium, sum(coalesce(total_spend, 0)::DOUBLE / len(media)) AS total_spend,
           sum(coalesce(all_revenue, 0)::DOUBLE / len(media)) AS all_revenue,
           sum(coalesce(new_conversions, 0)::DOUBLE / len(media)) AS new_conversions
    FROM (SELECT *, unnest(media) AS medium FROM labelled)
    GROUP BY ALL
)
SELECT *, total_spend / nullif(new_conversions, 0) AS ncac FROM sums
