-- Every tiered attribution row with its affiliate, its period as text and the first rule it breaks.
SELECT t.*, nullif(regexp_extract(tier_3, '^[0-9]*'), '') AS affiliate_id,
       substr(file_name, 36, 12) = 'AllCustomers' AS all_customers,
       substr(file_name, 49, 10) AS start_text, substr(file_name, 60, 10) AS end_text,
       CASE WHEN tier_1 IS DISTINCT FROM 'Affiliate' THEN 'other_channel'
            WHEN tier_2 = excluded_network THEN 'excluded_network'
            WHEN tier_3 IS NULL OR regexp_matches(tier_3, '^[A-Za-z]') THEN 'no_numeric_tier' END AS broken_rule
FROM tiered_attribution t
LEFT JOIN campaigns c ON c.campaign = t.campaign
