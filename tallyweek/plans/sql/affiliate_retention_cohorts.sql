-- uses: payout_table_rewrite
WITH paid AS (
    SELECT *, min(start_date) OVER (PARTITION BY campaign, affiliate_id) AS cohort_week
    FROM payout_table_rewrite WHERE spend > 0 AND affiliate_id IS NOT NULL AND report_day IS NOT NULL
), weeks AS (
    SELECT campaign, cohort_week, ((start_date - cohort_week) // 7)::INT AS weeks_since,
           count(DISTINCT affiliate_id) AS active
    FROM paid GROUP BY ALL
), sizes AS (
    SELECT campaign, cohort_week, count(DISTINCT affiliate_id) AS cohort_size FROM paid GROUP BY ALL
)
SELECT *, active / cohort_size AS retention FROM weeks JOIN sizes USING (campaign, cohort_week)
