"""Import hand-coding sheets end to end from the raw files that labs upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.plans.imports.sheets import publish_sheets, build_sheet_delivery
from gazeloom.sources.files import get_latest_versions, read_uploads
from gazeloom.sources.sheet_files import read_sheet_files
from gazeloom.workspace import releases_intermediates


@releases_intermediates
def import_sheet_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the latest version of each coding sheet file, through its last coded frame."""
    files = get_latest_versions(read_uploads(spark, data_dir, "coding_sheet"))
    rows, rejected = read_sheet_files(files)
    return publish_sheets(build_sheet_delivery(rows, rejected), files, out_dir)
