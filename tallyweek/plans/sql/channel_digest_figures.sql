-- The channel digest without its message.
-- uses: channel_latest_week
SELECT campaign, week_no,
       list(channel ORDER BY all_revenue DESC, channel)[1] AS top_1,
       list(channel ORDER BY all_revenue DESC, channel)[2] AS top_2,
       list(channel ORDER BY all_revenue, channel)[1] AS bottom_1,
       list(channel ORDER BY all_revenue, channel)[2] AS bottom_2
FROM channel_latest_week
WHERE all_revenue IS NOT NULL
GROUP BY campaign, week_no
