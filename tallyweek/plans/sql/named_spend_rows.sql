-- The rows of both spend feeds that have an id, with the cleaned name and its lower-case form.
WITH cleaned AS (
    SELECT campaign, affiliate_id, money, trim(regexp_replace(affiliate_name, ' *\(\d+\)', '', 'g'), ' ') AS name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (SELECT campaign, affiliate_id, affiliate_name, money FROM weekly_spend
          UNION ALL SELECT campaign, network_affiliate_id, affiliate_name, payout FROM daily_payouts)
    WHERE affiliate_id IS NOT NULL
)
SELECT *, lowered NOT IN ('', 'test partner') AS identifying FROM cleaned
