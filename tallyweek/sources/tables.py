"""Input tables, each stored as a Parquet file or folder under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyweek.schemas import TABLE_SCHEMAS, Feeds


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet`` with its declared schema, which avoids a schema inference job.

    If ``campaign`` is set, the filter is pushed down to the scan of every table with a campaign column.
    """

    spark: SparkSession
    folder: str
    campaign: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.chosen(
            self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))
        )

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def chosen(self, df: DataFrame) -> DataFrame:
        if self.campaign is None or "campaign" not in df.columns:
            return df
        return df.filter(df["campaign"] == self.campaign)

    def feeds(self) -> Feeds:
        return Feeds(*(self[name] for name in Feeds._fields))
