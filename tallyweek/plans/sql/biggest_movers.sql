-- uses: affiliate_week_over_week
WITH moves AS (
    SELECT *, if(if(metric = 'ncac', -pct_change, pct_change) > 0, 'improved', 'declined') AS side
    FROM affiliate_week_over_week
    WHERE metric IN ('ncac', 'all_revenue', 'new_conversions') AND round(pct_change, 6) <> 0
)
SELECT campaign, week_name, metric, side,
       (row_number() OVER (PARTITION BY campaign, week_name, metric, side
                           ORDER BY round(abs(pct_change), 6) DESC, affiliate_id))::INT AS place,
       affiliate_id, previous_value, metric_value, pct_change
FROM moves
QUALIFY place <= 2
