SELECT * FROM channel_metrics
