-- uses: classify_affiliates, affiliate_scorecard
WITH red AS (
    SELECT campaign, affiliate_id, week_name, total_spend, new_conversions,
           lag(week_name) OVER (PARTITION BY campaign, affiliate_id ORDER BY week_name)
               IS DISTINCT FROM week_name - 1 AS opens_run
    FROM classify_affiliates JOIN affiliate_scorecard USING (campaign, week_name, affiliate_id)
    WHERE status = 'red_zone'
), numbered AS (
    SELECT *, max(if(opens_run, week_name, NULL)) OVER (PARTITION BY campaign, affiliate_id ORDER BY week_name)
                  AS first_week
    FROM red
), runs AS (
    SELECT campaign, affiliate_id, first_week, max(week_name) AS last_week, count(*)::INT AS weeks,
           sum(total_spend) AS total_spend, sum(new_conversions) AS new_conversions
    FROM numbered GROUP BY ALL
)
SELECT *, total_spend - 310 * new_conversions AS excess_spend,
       last_week = (SELECT max(week_name) FROM affiliate_scorecard s WHERE s.campaign = runs.campaign) AS ongoing
FROM runs
