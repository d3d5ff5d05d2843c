-- uses: named_spend_rows
WITH RECURSIVE aliases AS (
    SELECT DISTINCT affiliate_id, lowered FROM named_spend_rows WHERE identifying
), links AS (
    SELECT DISTINCT a.affiliate_id AS one, b.affiliate_id AS other FROM aliases a JOIN aliases b USING (lowered)
), reach AS (
    SELECT DISTINCT affiliate_id, affiliate_id AS reached FROM named_spend_rows
    UNION
    SELECT affiliate_id, other FROM reach JOIN links ON one = reached
)
SELECT affiliate_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
