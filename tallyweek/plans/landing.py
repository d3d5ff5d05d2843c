"""Jobs that process raw CSV exports from a landing folder or from the ``landing_files`` archive table.

A ``layout`` maps the two folder levels between a campaign and its files to a feed. If no ``root`` is
given, jobs restore the archived landing folder as files and read those.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import exports
from tallyweek.operators.exports import TREE_LAYOUT, VENDOR_LAYOUT, TreeLayout
from tallyweek.plans.inputs import Inputs
from tallyweek.sources.csv_files import write_campaign_csv
from tallyweek.sources.csv_records import read_record_chunks
from tallyweek.sources.landing import (
    LoadedExports,
    list_tree,
    read_exports,
    restore_tree,
)
from tallyweek.workspace import get_job_folder, materialize, checkpoint_to_table


def landing_tree_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    layout: TreeLayout = TREE_LAYOUT,
) -> DataFrame:
    """Run the end-to-end pipeline from the landing folder ``root`` to one scorecard CSV per campaign.

    Overwrites ``scorecards`` and ``feeds``; the latter holds the typed tables and quarantined records.
    Campaign settings, calendars and the traffic-source lookup are read from ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    folder = get_job_folder(spark, output_dir)
    scorecard = materialize(
        inputs.scorecard(_load_tree(inputs, folder, root, layout).feeds())
    )
    write_campaign_csv(scorecard, f"{folder}/scorecards")
    return scorecard


def landing_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    layout: TreeLayout = TREE_LAYOUT,
) -> DataFrame:
    """Load the landing folder ``root`` into four typed tables and return control totals read from them.

    Overwrites ``feeds``.
    """
    loaded_exports = _load_tree(
        Inputs(spark, data_dir), get_job_folder(spark, output_dir), root, layout
    )
    return exports.compute_control_totals(loaded_exports.feeds())


def vendor_tree_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    layout: TreeLayout = VENDOR_LAYOUT,
) -> DataFrame:
    """Load a landing folder whose feed folders are named after vendors, and summarize the load per folder.

    Overwrites ``feeds``. The ``status`` column flags folders that are not in the layout or have no valid records.
    """
    loaded_exports = _load_tree(
        Inputs(spark, data_dir), get_job_folder(spark, output_dir), root, layout
    )
    return exports.summarize_folder_loads(loaded_exports.records())


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with its campaign and feed; the feed is null for files that no job reads."""
    return exports.build_file_inventory(Inputs(spark, data_dir)["landing_files"])


def landing_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each export against its feed's schema and count its valid and invalid records.

    Overwrites ``quarantine`` with the rejected records and their rejection reasons.
    """
    validation_results = checkpoint_to_table(
        exports.collapse_valid_records(
            exports.parse(_read_archived_chunks(spark, data_dir))
        )
    )
    exports.select_rejected_records(validation_results).write.parquet(
        f"{get_job_folder(spark, output_dir)}/quarantine", mode="overwrite"
    )
    return exports.summarize_file_validation(validation_results)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences in column names, positions or inferred types across a feed's files."""
    return exports.detect_schema_drift(_read_archived_chunks(spark, data_dir))


def _read_archived_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_chunks(
        exports.filter_feed_files(Inputs(spark, data_dir)["landing_files"])
    )


def _load_tree(
    inputs: Inputs, folder: str, root: str | None, layout: TreeLayout
) -> LoadedExports:
    if root is None:
        root = get_job_folder(inputs.spark)
        listing = restore_tree(inputs["landing_files"], root)
    else:
        listing = checkpoint_to_table(list_tree(inputs.spark, root))
    loaded_exports = LoadedExports(inputs.spark, f"{folder}/feeds")
    loaded_exports.write(read_exports(listing, root, layout))
    return loaded_exports
