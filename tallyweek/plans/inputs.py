"""Input tables and intermediate DataFrames shared across jobs."""

from pyspark.sql import DataFrame

from tallyweek.functions.numbers import kpi_columns
from tallyweek.operators import attribution, scorecard, spend
from tallyweek.schemas import TABLE_SCHEMAS, Feeds
from tallyweek.settings import EXPORT_YEAR, EXPORT_YEAR_SETTING
from tallyweek.sources.csv_files import read_csv
from tallyweek.sources.landing import read_sheet_exports
from tallyweek.sources.tables import Tables


class Inputs(Tables):
    """Input tables and lazy DataFrames derived from them. Spark prunes whatever a job does not use."""

    @property
    def year(self) -> int:
        """The year in which the periods of weekly spend files start."""
        return int(self.spark.conf.get(EXPORT_YEAR_SETTING, str(EXPORT_YEAR)))

    def sheet_rows(self, csv_folder: str | None = None) -> DataFrame:
        """Read the workbook table, or the CSV sheet exports in ``csv_folder`` if given."""
        return (
            self["sheet_rows"]
            if csv_folder is None
            else read_sheet_exports(self.spark, csv_folder)
        )

    def table_or_csv(self, name: str, csv_path: str | None) -> DataFrame:
        """Read an input table, or a CSV export with the same schema if ``csv_path`` is given."""
        return (
            self[name]
            if csv_path is None
            else self.chosen(read_csv(self.spark, csv_path, TABLE_SCHEMAS[name]))
        )

    def spend_lines(self) -> DataFrame:
        return spend.spend_lines(
            self["weekly_spend"],
            self["daily_payouts"],
            self["campaign_weeks"],
            self.year,
        )

    def attribution_lines(self) -> DataFrame:
        return attribution.attribution_lines(
            self["tiered_attribution"],
            self["daily_attribution"],
            self["campaigns"],
            self["campaign_weeks"],
        )

    def weekly_sums(
        self,
        feeds: Feeds | None = None,
        keep_unattributed: bool = False,
        named: bool = True,
    ) -> DataFrame:
        """Aggregate the scorecard measures from the feed tables, or from the given ``feeds`` (e.g. streams)."""
        return scorecard.weekly_sums(
            feeds or self.feeds(),
            self["campaigns"],
            self["campaign_weeks"],
            self.year,
            keep_unattributed,
            named,
        )

    def affiliate_weeks(self) -> DataFrame:
        """Return the scorecard measures and ``ncac``, for jobs that need neither names nor traffic sources."""
        return self.weekly_sums(named=False).select("*", *kpi_columns("ncac"))

    def sourced_weeks(self) -> DataFrame:
        """Return the scorecard without affiliate names, which would require a second aggregation."""
        weeks_with_source = scorecard.with_traffic_source(
            self.affiliate_weeks(), self["traffic_sources"]
        )
        return weeks_with_source.select(
            "*", *kpi_columns("all_aov", "new_customer_share")
        )

    def scorecard(
        self, feeds: Feeds | None = None, keep_unattributed: bool = False
    ) -> DataFrame:
        return scorecard.score(
            self.weekly_sums(feeds, keep_unattributed), self["traffic_sources"]
        )
