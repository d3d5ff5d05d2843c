-- The traffic digest without its message.
-- uses: affiliate_conversion_rate
SELECT campaign, week_no, sum(r.hits)::BIGINT AS hits, sum(r.conversions)::BIGINT AS conversions,
       max(campaign_rate) AS conversion_rate, count(affiliate_id) AS affiliates,
       first(affiliate_id ORDER BY r.hits DESC, affiliate_id) FILTER (affiliate_id IS NOT NULL) AS most_hits_affiliate,
       first(affiliate_id ORDER BY r.conversion_rate DESC,
       affiliate_id) FILTER (affiliate_id IS NOT NULL AND r.hits > 0)
           AS best_rate_affiliate
FROM (FROM affiliate_conversion_rate QUALIFY week_no = max(week_no) OVER (PARTITION BY campaign)) r
GROUP BY campaign, week_no
