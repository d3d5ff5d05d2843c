"""Default job parameters, based on the agency's reporting conventions."""

from datetime import date

# Weekly spend files omit the year, so their periods are assumed to start in this one. Nearly every job
# depends on it, so it is overridden per session through the Spark config.
EXPORT_YEAR = 2024
EXPORT_YEAR_SETTING = "spark.tallyweek.exportYear"

# Number of campaign buckets per week in a new incremental table. With more buckets, small batches
# read less data but large batches write more files. The count is fixed when the table is created.
TABLE_BUCKETS = 4
TABLE_BUCKETS_SETTING = "spark.tallyweek.tableBuckets"

# The cost per new customer that separates top performers from the red zone.
NCAC_THRESHOLD = 310

# Start date of the custom reporting calendar and the length of its partial first week.
ANCHOR_DAY = date(2024, 7, 29)
FIRST_WEEK_DAYS = 4

# Budget bounds for a single reallocation, as multiples of current spend.
MIN_BUDGET_FACTOR = 0.85
MAX_BUDGET_FACTOR = 1.2
