"""Ingest XML logs that map tracker IDs to stimuli."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from gazeloom.functions.parsing import DIGITS
from gazeloom.functions.text import (
    file_name,
    first_match,
    split_part,
    replace_first,
    strip,
)
from gazeloom.sources.files import read_uploads
from gazeloom.sources.xml import numbered_elements, read_elements
from gazeloom.store import Store
from gazeloom.workspace import releases_intermediates

STIMULUS_SCHEMA = "GUID string, Name string, Type string, StimulusFile string"
MEDIA_EXTENSION_PATTERN = r"\.(?:mov|jpg|png|avi)"


@releases_intermediates
def read_stimulus_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a lookup table from stimulus IDs to normalized names, files and trial numbers.

    Logs are named ``log-<batch>-<age>-<list>.xml``, where ``<list>`` may include a version number.
    """
    files = read_uploads(spark, data_dir, "stimulus_log")
    logs, malformed = read_elements(files, "Stimulus", STIMULUS_SCHEMA)
    log_name = regexp_replace(file_name("file_path"), r"\.xml\z", "")
    name = replace_first("element.Name", MEDIA_EXTENSION_PATTERN)
    name_without_digits = regexp_replace(name, f"_*{DIGITS}", "")
    entries = numbered_elements(logs, "entry_no").select(
        "file_id",
        "entry_no",
        col("element.GUID").alias("guid"),
        strip(replace_first(name_without_digits, r"\.")).alias("stimulus_name"),
        replace_first("element.StimulusFile", MEDIA_EXTENSION_PATTERN).alias(
            "stimulus"
        ),
        col("element.Type").alias("stimulus_type"),
        first_match(name, DIGITS).try_cast("int").alias("trial_num"),
        replace_first(split_part(log_name, "-", 4), f"_{DIGITS}").alias("order_name"),
        split_part(log_name, "-", 3).alias("order_age"),
    )
    store = Store.for_job(spark, out_dir, "stimulus-key")
    return store.publish({"stimulus_key": entries, "set_aside": malformed}).read(
        "stimulus_key"
    )
