-- The period that each well-formed weekly spend file name states. Short names have no week number.
-- uses: landing_file_inventory
WITH names AS (
    SELECT file_name FROM weekly_spend UNION SELECT file_name FROM landing_file_inventory
), parts AS (
    SELECT file_name, unnest(regexp_extract(
        file_name, '^(?:W(\d+)_)?([A-Za-z]{3})[A-Za-z]*(\d+)_([A-Za-z]{3})[A-Za-z]*(\d+)\.csv',
        ['number', 'month_1', 'day_1', 'month_2', 'day_2']))
    FROM names
    WHERE regexp_full_match(file_name, 'W\d{1,9}(_[A-Za-z]{3,}\d\d?){2}\.csv|[A-Za-z]{3}\d\d?_[A-Za-z]{3}\d\d?\.csv')
), dates AS (
    SELECT file_name, try_cast(number AS INT) AS week_name,
           try_strptime(concat_ws(' ', 2024, month_1, day_1), '%Y %b %d')::DATE AS week_start_date,
           try_strptime(concat_ws(' ', 2024, month_2, day_2), '%Y %b %d')::DATE AS end_in_2024,
           CASE WHEN end_in_2024 < week_start_date
                THEN try_strptime(concat_ws(' ', 2025, month_2, day_2), '%Y %b %d')::DATE
                ELSE end_in_2024 END AS week_end_date
    FROM parts
)
SELECT file_name, week_name, week_start_date, week_end_date
FROM dates
WHERE week_start_date IS NOT NULL AND week_end_date IS NOT NULL
