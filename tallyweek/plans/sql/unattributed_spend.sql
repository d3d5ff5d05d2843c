-- uses: unified_spend, affiliate_scorecard
SELECT campaign, week_start_date, week_end_date, affiliate_id, affiliate_name, total_spend,
       EXISTS (FROM affiliate_scorecard s WHERE s.campaign = u.campaign AND s.affiliate_id = u.affiliate_id)
           AS ever_attributed
FROM unified_spend u
ANTI JOIN affiliate_scorecard USING (campaign, week_start_date, week_end_date, affiliate_id)
