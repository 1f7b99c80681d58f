"""End-to-end tests for the pipeline (raw samples, common tables, analysis) and the CLI."""

from __future__ import annotations

import math
from operator import itemgetter

import pytest

from gazeloom import jobs
from gazeloom.__main__ import main
from gazeloom.plans.publishing.pooling import write_pooled_tables
from gazeloom.schemas import COMMON_TABLES, get_primary_key
from gazeloom.sources.tables import read_table
from gazeloom.store import Store
from tests.support import assert_rows, to_tuples


@pytest.fixture(scope="module")
def pool(spark, run, tmp_path_factory):
    def pool_job_output(job) -> str:
        pooled_dir = str(tmp_path_factory.mktemp("pooled"))
        write_pooled_tables(spark, run(job).out_dir, pooled_dir)
        return pooled_dir

    return pool_job_output


def test_pooling_keeps_ids_contiguous_and_adds_no_violations(
    spark, run, pool, tmp_path
):
    pooled_dir = pool(jobs.import_all_studies)
    for name in COMMON_TABLES:
        ids = sorted(
            row[0]
            for row in to_tuples(
                read_table(spark, pooled_dir, name).select(get_primary_key(name))
            )
        )
        assert ids == list(range(len(ids))), name
    before_df = Store(spark, run(jobs.import_all_studies).out_dir).read("violations")
    jobs.validate_processed_tables(spark, pooled_dir, str(tmp_path))
    after_df = Store(spark, tmp_path).read("summary").where("n_violations > 0")
    after_df = after_df.drop("first_id", "scope")
    assert_rows(
        after_df,
        to_tuples(before_df.groupBy("table_name", "column_name", "rule").count()),
    )


def test_imported_samples_can_be_analysed_and_relabelled(spark, run, pool):
    pooled_dir = pool(jobs.import_tracker_samples)
    looks_df = run(jobs.import_tracker_samples).result
    curves_df = jobs.pooled_timecourse(spark, pooled_dir).groupBy("t_norm").sum("n")
    scored_df = looks_df.where("aoi IN ('target', 'distractor')")
    assert_rows(curves_df, to_tuples(scored_df.groupBy("t_norm").count()))
    labels_df = read_table(spark, pooled_dir, "aoi_timepoints")
    relabelled_df = jobs.relabel_positions(spark, pooled_dir).select(
        "source_id", *labels_df.columns[1:]
    )
    assert_rows(relabelled_df, to_tuples(labels_df))


def test_relabelling_uses_aoi_regions_and_preserves_trials_without_xy_data(
    spark, run, tables
):
    trials, trial_types, region_sets = (
        {row[get_primary_key(name)]: row for row in tables[name]}
        for name in ("trials", "trial_types", "aoi_region_sets")
    )

    def get_expected_aoi(row: dict) -> str:
        trial_type = trial_types.get(
            trials.get(row["trial_id"], {}).get("trial_type_id"), {}
        )
        regions = region_sets.get(trial_type.get("aoi_region_set_id"), {})
        for side in ("left", "right"):
            spans = [
                (
                    regions.get(f"{side[0]}_{axis}_min"),
                    row[axis],
                    regions.get(f"{side[0]}_{axis}_max"),
                )
                for axis in "xy"
            ]
            if all(None not in span and span[0] < span[1] < span[2] for span in spans):
                return {side: "target", None: side}.get(
                    trial_type["target_side"], "distractor"
                )
        is_missing = any(row[axis] is None or math.isnan(row[axis]) for axis in "xy")
        return "missing" if is_missing else "other"

    get_key = itemgetter("administration_id", "trial_id", "t_norm")
    xy_trials = {get_key(row)[:2] for row in tables["xy_timepoints"]}
    aoi_only_rows = [
        row for row in tables["aoi_timepoints"] if get_key(row)[:2] not in xy_trials
    ]
    result_df = run(jobs.relabel_positions).result
    assert_rows(
        result_df.drop("aoi_timepoint_id"),
        [
            (True, row["xy_timepoint_id"], *get_key(row), get_expected_aoi(row))
            for row in tables["xy_timepoints"]
        ]
        + [
            (False, row["aoi_timepoint_id"], *get_key(row), row["aoi"])
            for row in aoi_only_rows
        ],
    )
    assert_rows(result_df.select("aoi_timepoint_id"), zip(range(result_df.count())))
    summary_df = Store(spark, run(jobs.relabel_positions).out_dir).read("summary")
    assert {row.rule for row in summary_df.collect()} == {
        "reference",
        "required",
        "domain",
    }


def test_cli_forwards_options_and_saves_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    main(
        [
            "administration_timecourse",
            data_dir,
            "--more-than",
            "2",
            "--save",
            output_path,
        ]
    )
    expected_df = jobs.administration_timecourse(spark, data_dir, more_than=2)
    assert_rows(spark.read.parquet(output_path), to_tuples(expected_df))


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)
