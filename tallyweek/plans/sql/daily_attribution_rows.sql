-- Every daily attribution row with its day, its affiliate and the first rule it breaks.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(platform) THEN platform::JSON -> '$.medium' END AS medium FROM daily_attribution
)
SELECT a.*,
       CASE WHEN regexp_matches(report_date, '^\d{4}-\d\d-\d\d') AND report_date >= '0001'
            THEN try_cast(left(report_date, 10) AS DATE) END AS report_day,
       CASE WHEN list_contains(campaign_numbers, campaign_id) THEN campaign_id
            WHEN json_type(medium) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN nullif(medium ->> '$', '')
       END AS affiliate_id,
       CASE WHEN c.campaign IS NULL THEN 'unknown_campaign'
            WHEN (list_contains(campaign_numbers, campaign_id) OR campaign_id = network_label) IS NOT TRUE
                THEN 'other_channel'
            WHEN affiliate_id = network_label OR affiliate_id = '{affiliate_id}' THEN 'placeholder_id'
       END AS broken_rule
FROM parsed a
LEFT JOIN campaigns c ON c.campaign = a.campaign
