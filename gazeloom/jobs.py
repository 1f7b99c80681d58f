"""Re-export all jobs in one namespace: ``jobs.<name>(spark, data_dir)`` returns a DataFrame."""

from gazeloom.plans.analysis.coverage import approx_contributors, sample_composition
from gazeloom.plans.analysis.positions import map_gaze_positions, relabel_positions
from gazeloom.plans.analysis.shifts import score_first_shifts, trim_reaction_times
from gazeloom.plans.analysis.star import denormalize_timepoints
from gazeloom.plans.analysis.timecourses import (
    administration_timecourse,
    aoi_shares,
    pooled_timecourse,
    subject_timecourse_by_age,
    timecourse_by_age,
    timecourse_by_novelty,
    timecourse_by_word,
    timecourse_report,
    window_accuracy,
)
from gazeloom.plans.dimensions.designs import (
    assemble_phrases,
    build_stimuli,
    fill_translations,
    mirror_image_pairs,
)
from gazeloom.plans.dimensions.people import (
    build_administrations,
    build_subjects,
    count_participants,
    parse_session_paths,
)
from gazeloom.plans.dimensions.pictures import label_trial_stimuli
from gazeloom.plans.imports.all_studies import import_all_studies, report_all_studies
from gazeloom.plans.imports.exports import (
    import_flagged_gaze,
    import_gaze_hits,
    import_labelled_gaze,
    import_step_codes,
)
from gazeloom.plans.imports.intervals import import_annotation_tiers, import_look_logs
from gazeloom.plans.imports.sheet_uploads import import_sheet_uploads
from gazeloom.plans.imports.sheets import import_coding_sheets
from gazeloom.plans.imports.tracker import (
    import_message_samples,
    import_tracker_samples,
)
from gazeloom.plans.imports.with_settings import import_with_settings
from gazeloom.plans.models.bootstrap import bootstrap_timecourse
from gazeloom.plans.models.diffusion import fit_drift_diffusion
from gazeloom.plans.models.logit import fit_accuracy_logit
from gazeloom.plans.models.smoothing import smooth_timecourse
from gazeloom.plans.publishing.datasets import export_dataset_folders, number_timepoints
from gazeloom.plans.publishing.pooling import pool_studies
from gazeloom.plans.publishing.registry import merge_subject_registry
from gazeloom.plans.publishing.uploads import upsert_tracker_files
from gazeloom.plans.quality.codings import (
    count_look_conflicts,
    crosstab_coder_tiers,
    crosstab_look_codings,
)
from gazeloom.plans.quality.deliveries import (
    check_lookup_fanout,
    check_repeat_visits,
    check_stimulus_coverage,
    check_subject_conflicts,
    check_trial_counts,
    match_session_manifest,
)
from gazeloom.plans.quality.folders import check_study_folders
from gazeloom.plans.quality.processed import (
    check_time_grid,
    quarantine_orphan_timepoints,
    validate_processed_tables,
)
from gazeloom.plans.samples.inspection import tracker_timecourse
from gazeloom.plans.samples.stimuli import (
    infer_order_lists,
    label_named_boxes,
    match_trials_by_picture,
)
from gazeloom.plans.samples.timing import (
    approx_sample_rates,
    bin_stimulus_samples,
    fill_messages_down,
    resample_gaze_linear,
)
from gazeloom.plans.sheets.frames import (
    profile_sheet_frames,
    score_coded_shifts,
    sheet_timecourse,
)
from gazeloom.plans.sheets.repairs import repair_sheet_labels
from gazeloom.plans.sheets.trials import (
    apply_corrections,
    assign_trial_ids,
    correct_word_onsets,
)
from gazeloom.plans.uploads.exports import (
    map_export_columns,
    read_hit_exports,
    read_sample_reports,
)
from gazeloom.plans.uploads.order_lists import read_order_lists, read_presentation_logs
from gazeloom.plans.uploads.plain_text import (
    clean_column_names,
    read_annotation_files,
    read_parameter_traces,
)
from gazeloom.plans.uploads.sheet_files import import_sheet_files, read_seconds_sheets
from gazeloom.plans.uploads.stimulus_logs import read_stimulus_logs
from gazeloom.plans.uploads.tracker_text import (
    import_tracker_files,
    read_tracker_headers,
)
from gazeloom.plans.uploads.workbooks import (
    read_grouped_orders,
    read_look_workbooks,
    read_workbook_orders,
    unroll_workbooks,
)
from gazeloom.streaming.catalog import stream_file_catalog
from gazeloom.streaming.samples import stream_clean_samples, stream_track_loss
from gazeloom.streaming.timecourse import stream_timecourse
from gazeloom.streaming.trials import stream_trial_segments

__all__ = [
    "administration_timecourse",
    "aoi_shares",
    "apply_corrections",
    "approx_contributors",
    "approx_sample_rates",
    "assemble_phrases",
    "assign_trial_ids",
    "bin_stimulus_samples",
    "bootstrap_timecourse",
    "build_administrations",
    "build_stimuli",
    "build_subjects",
    "check_lookup_fanout",
    "check_repeat_visits",
    "check_stimulus_coverage",
    "check_study_folders",
    "check_subject_conflicts",
    "check_time_grid",
    "check_trial_counts",
    "clean_column_names",
    "correct_word_onsets",
    "count_look_conflicts",
    "count_participants",
    "crosstab_coder_tiers",
    "crosstab_look_codings",
    "denormalize_timepoints",
    "export_dataset_folders",
    "fill_messages_down",
    "fill_translations",
    "fit_accuracy_logit",
    "fit_drift_diffusion",
    "import_all_studies",
    "import_annotation_tiers",
    "import_coding_sheets",
    "import_flagged_gaze",
    "import_gaze_hits",
    "import_labelled_gaze",
    "import_look_logs",
    "import_message_samples",
    "import_sheet_files",
    "import_sheet_uploads",
    "import_step_codes",
    "import_tracker_files",
    "import_tracker_samples",
    "import_with_settings",
    "infer_order_lists",
    "label_named_boxes",
    "label_trial_stimuli",
    "map_export_columns",
    "map_gaze_positions",
    "match_session_manifest",
    "match_trials_by_picture",
    "merge_subject_registry",
    "mirror_image_pairs",
    "number_timepoints",
    "parse_session_paths",
    "pool_studies",
    "pooled_timecourse",
    "profile_sheet_frames",
    "quarantine_orphan_timepoints",
    "read_annotation_files",
    "read_grouped_orders",
    "read_hit_exports",
    "read_look_workbooks",
    "read_order_lists",
    "read_parameter_traces",
    "read_presentation_logs",
    "read_sample_reports",
    "read_seconds_sheets",
    "read_stimulus_logs",
    "read_tracker_headers",
    "read_workbook_orders",
    "relabel_positions",
    "repair_sheet_labels",
    "report_all_studies",
    "resample_gaze_linear",
    "sample_composition",
    "score_coded_shifts",
    "score_first_shifts",
    "sheet_timecourse",
    "smooth_timecourse",
    "stream_clean_samples",
    "stream_file_catalog",
    "stream_timecourse",
    "stream_track_loss",
    "stream_trial_segments",
    "subject_timecourse_by_age",
    "timecourse_by_age",
    "timecourse_by_novelty",
    "timecourse_by_word",
    "timecourse_report",
    "tracker_timecourse",
    "trim_reaction_times",
    "unroll_workbooks",
    "upsert_tracker_files",
    "validate_processed_tables",
    "window_accuracy",
]
