SELECT file_path, CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS campaign,
       CASE WHEN regexp_full_match(file_path, '[^/]*/(Affiliate Network Platform/(weekly_spend|daily_payouts)'
                                   || '|Attribution Tool Platform/(tiered|daily)_attribution)/[^/]*\.csv')
            THEN split_part(file_path, '/', 3) END AS feed,
       split_part(file_path, '/', -1) AS file_name, strlen(file_text) AS size_bytes
FROM landing_files
