-- Each value is a fraction of two integers, so that halves are recognised exactly.
WITH fractions AS (
    SELECT campaign, week_no, channel, [
        {'n': all_customers * (aov_all::DECIMAL(38, 4) * 10000)::HUGEINT, 'd': 10000::HUGEINT},
        {'n': new_customers * (aov_new::DECIMAL(38, 4) * 10000)::HUGEINT, 'd': 10000::HUGEINT},
        {'n': 100 * new_customers::HUGEINT, 'd': nullif(all_customers, 0)::HUGEINT},
        {'n': (spend::DECIMAL(38, 4) * 10000)::HUGEINT, 'd': 10000 * nullif(new_customers, 0)::HUGEINT},
        {'n': (spend::DECIMAL(38, 4) * 10000)::HUGEINT, 'd': 10000 * nullif(all_customers, 0)::HUGEINT}
    ] AS exact
    FROM channel_metrics
), nearest AS (
    SELECT *, [
        (sign(f.n) * sign(f.d) * (
            abs(f.n) // abs(f.d) + (2 * (abs(f.n) % abs(f.d)) + abs(f.n) // abs(f.d) % 2 > abs(f.d))::INT
        ))::DECIMAL(38, 0) FOR f IN exact
    ] AS whole
    FROM fractions
)
SELECT campaign, week_no, channel, whole[1] AS all_revenue, whole[2] AS new_revenue, whole[3] AS new_customer_pct,
       whole[4] AS ncac, whole[5] AS cac
FROM nearest
