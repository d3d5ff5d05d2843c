-- uses: payout_days
SELECT DISTINCT campaign, report_day, affiliate_id, affiliate_name, payout FROM payout_days WHERE report_day IS NOT NULL
