-- uses: payout_days
WITH uses AS (
    SELECT affiliate_id, report_day,
           translate(trim(affiliate_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           count(*) AS n
    FROM payout_days WHERE affiliate_id IS NOT NULL AND report_day IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT affiliate_id, report_day, first(name ORDER BY n DESC, name) AS affiliate_name
    FROM uses WHERE name NOT IN ('', 'test partner') GROUP BY affiliate_id, report_day
), changes AS (
    FROM daily
    QUALIFY affiliate_name IS DISTINCT FROM lag(affiliate_name) OVER (PARTITION BY affiliate_id ORDER BY report_day)
)
SELECT affiliate_id, (row_number() OVER by_day)::INT AS version, affiliate_name, report_day AS valid_from,
       lead(report_day) OVER by_day - 1 AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY affiliate_id ORDER BY report_day)
