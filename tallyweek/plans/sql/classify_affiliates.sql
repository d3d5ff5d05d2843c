-- uses: affiliate_scorecard
SELECT s.campaign, s.week_name, s.affiliate_id, s.ncac, p.ncac AS previous_ncac,
       CASE WHEN round(s.ncac, 6) < 310 AND round(s.ncac, 6) < round(p.ncac, 6) THEN 'top'
            WHEN round(s.ncac, 6) > 310 AND round(s.ncac, 6) > round(p.ncac, 6) THEN 'red_zone'
            ELSE 'neutral' END AS status,
       (status = 'red_zone' AND s.all_revenue > p.all_revenue AND s.all_conversions > p.all_conversions) IS TRUE
           AS growing
FROM affiliate_scorecard s
LEFT JOIN affiliate_scorecard p
  ON p.campaign = s.campaign AND p.affiliate_id = s.affiliate_id AND p.week_name = s.week_name - 1
WHERE s.affiliate_id IS NOT NULL
