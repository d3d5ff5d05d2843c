-- One row per brand, week and headline metric, nulls included.
-- uses: brand_weekly_totals
SELECT campaign, week_name, unnest(['total_spend', 'all_revenue', 'new_conversions', 'ncac']) AS metric,
       unnest([total_spend::DOUBLE, all_revenue::DOUBLE, new_conversions::DOUBLE, ncac]) AS metric_value
FROM brand_weekly_totals
