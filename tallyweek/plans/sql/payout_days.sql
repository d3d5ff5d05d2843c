-- Every payout row with its day, or null where the date is not a real one.
SELECT *, network_affiliate_id AS affiliate_id,
       CASE WHEN regexp_matches(report_date, '^\d{4}-\d\d-\d\d') AND report_date >= '0001'
            THEN try_cast(left(report_date, 10) AS DATE) END AS report_day
FROM daily_payouts
