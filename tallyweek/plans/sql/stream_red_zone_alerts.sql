-- uses: classify_affiliates, affiliate_scorecard
SELECT campaign, affiliate_id, week_name, ncac, previous_ncac, growing
FROM classify_affiliates c
WHERE status = 'red_zone'
    AND week_name = (SELECT max(week_name) FROM affiliate_scorecard s WHERE s.campaign = c.campaign)
