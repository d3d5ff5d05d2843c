-- uses: affiliate_scorecard
SELECT * FROM affiliate_scorecard
