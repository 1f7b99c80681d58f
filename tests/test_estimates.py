"""Test error bounds of approximate aggregates and model recovery of known parameters."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gazeloom import jobs
from gazeloom.plans.models.bootstrap import bootstrap_mean
from tests.support import run_sql, to_tuples, write_tables


def write_experiment_tables(data_dir, looks, ages=None, datasets=None) -> str:
    """Write tables from (administration, trial, t, aoi) tuples, one subject per administration."""
    fields = ("administration_id", "trial_id", "t_norm", "aoi")
    timepoints = [
        {"aoi_timepoint_id": n, **dict(zip(fields, row))} for n, row in enumerate(looks)
    ]
    administrations = [
        {
            "administration_id": administration_id,
            "subject_id": administration_id,
            "dataset_id": datasets[administration_id] if datasets else 0,
            "age": ages[administration_id] if ages else 24.0,
        }
        for administration_id in {row["administration_id"] for row in timepoints}
    ]
    return write_tables(
        data_dir, aoi_timepoints=timepoints, administrations=administrations
    )


def aoi_label(is_target) -> str:
    return "target" if is_target else "distractor"


def test_approx_median_gap_is_within_rank_tolerance(run, data_dir):
    query = """
        SELECT session_id, list(gap), any_value(sample_rate)
        FROM (SELECT *,
                  time_us - lag(time_us) OVER (PARTITION BY session_id ORDER BY line_no) AS gap
              FROM (SELECT DISTINCT * FROM tracker_samples)
              WHERE row_type = 'SMP' AND time_us IS NOT NULL)
        LEFT JOIN lab_sessions USING (session_id) WHERE gap > 0 GROUP BY session_id
    """
    exact = {
        session_id: rest for session_id, *rest in to_tuples(run_sql(query, data_dir))
    }
    rows = run(jobs.approx_sample_rates).result.collect()
    assert sorted(row.session_id for row in rows) == sorted(exact)
    for row in rows:
        gaps = np.array(exact[row.session_id][0])
        logged_rate = exact[row.session_id][1]
        assert (row.n_gaps, row.logged_rate) == (len(gaps), logged_rate)
        assert row.median_gap_us in gaps
        assert (
            max((gaps < row.median_gap_us).mean(), (gaps > row.median_gap_us).mean())
            <= 0.51
        )
        assert row.estimated_rate == 1_000_000 / row.median_gap_us


@pytest.mark.parametrize("large", [False, True])
def test_contributor_estimates_are_within_five_percent(
    large, spark, data_dir, tmp_path
):
    if large:
        looks = [(n, 0, t, "target") for n in range(30_000) for t in (0, n % 7)]
        data_dir = write_experiment_tables(
            tmp_path, looks, datasets=[n % 2 for n in range(30_000)]
        )
    query = """
        SELECT dataset_id, t_norm, count(*), count(DISTINCT administration_id)
        FROM aoi_timepoints JOIN administrations USING (administration_id)
        WHERE t_norm IS NOT NULL AND aoi IN ('target', 'distractor')
        GROUP BY t_norm, ROLLUP (dataset_id)
    """
    exact = {row[:2]: row[2:] for row in to_tuples(run_sql(query, data_dir))}
    estimated = to_tuples(jobs.approx_contributors(spark, data_dir))
    assert len(estimated) == len(exact)
    for dataset_id, t_norm, n_looks, estimate in estimated:
        assert n_looks == exact[dataset_id, t_norm][0]
        assert estimate == pytest.approx(exact[dataset_id, t_norm][1], rel=0.05)


def test_bootstrap_confidence_intervals_contain_exact_means(run):
    shares = run(jobs.aoi_shares).result.where("aoi = 'target'").collect()
    bands = {row[:2]: row for row in run(jobs.bootstrap_timecourse).result.collect()}
    assert len(bands) == len(shares)
    for row in shares:
        band = bands[row.dataset_id, row.t_norm]
        assert (band.n, band.mean_share) == (row.n, pytest.approx(row.mean_share))
        assert (
            0
            <= band.ci_lower
            <= band.mean_share + 1e-12
            <= band.ci_upper + 2e-12
            <= 1.001
        )


def test_bootstrap_matches_row_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(3)
    groups = {key: rng.binomial(6, 0.7, 3 + 4 * key) / 6 for key in range(40)}
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key int, value double")
    bands = [
        bootstrap_mean(df.repartition(n), ["key"], "value").drop("n", "mean").collect()
        for n in (1, 5)
    ]
    assert sorted(bands[0]) == sorted(bands[1])
    for key, lower, upper in bands[0]:
        means = rng.choice(groups[key], (40_000, len(groups[key]))).mean(axis=1)
        p1, p5, p95, p99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
        assert p1 - 1e-9 <= lower <= p5 + 1e-9 and p95 - 1e-9 <= upper <= p99 + 1e-9


def test_logit_solves_likelihood_equations_and_recovers_coefficients(spark, tmp_path):
    rng = np.random.default_rng(5)
    ages = rng.uniform(12, 60, 40).tolist()
    true_coefs = np.array([-1.0, 0.8, 0.3])
    keys = [
        (n, trial, t)
        for n in range(40)
        for trial in range(8)
        for t in range(325, 2000, 25)
    ]
    design = np.array([(1, t / 1000, ages[n] / 12) for n, _, t in keys])
    outcome = rng.random(len(keys)) < 1 / (1 + np.exp(-design @ true_coefs))
    looks = [(*key, aoi_label(is_target)) for key, is_target in zip(keys, outcome)]
    excluded_looks = [
        (0, 0, 300, "target"),
        (0, 0, 500, "other"),
        (40, 0, 500, "target"),
    ]
    input_dir = write_experiment_tables(
        tmp_path, looks + excluded_looks, [*ages, math.inf]
    )
    (fit,) = jobs.fit_accuracy_logit(spark, input_dir).collect()
    coefs = np.array([fit.intercept, fit.b_time, fit.b_age])
    assert fit.n == len(keys)
    assert design.T @ (outcome - 1 / (1 + np.exp(-design @ coefs))) == pytest.approx(
        0, abs=1e-6
    )
    assert coefs == pytest.approx(true_coefs, abs=0.15)
    assert fit.p_typical == pytest.approx(1 / (1 + math.exp(-coefs @ [1, 1, 2])))


def test_logit_is_null_without_a_unique_finite_maximum(spark, tmp_path):
    outcomes, times = (True, False), (400, 800, 1200)
    cases = {
        "sound": [
            (subject, t, y) for subject in (0, 1) for t in times for y in outcomes
        ],
        "one age": [(0, t, y) for t in times for y in outcomes],
        "one time": [(subject, 400, y) for subject in (0, 1) for y in outcomes],
        "one outcome": [(subject, t, True) for subject in (0, 1) for t in times],
        "collinear": [
            (subject, times[subject], y) for subject in (0, 1) for y in outcomes
        ],
        "separated": [(subject, t, t > 500) for subject in (0, 1) for t in times],
        "always right": [
            (subject, t, y or subject)
            for subject in (0, 1)
            for t in times
            for y in outcomes
        ],
    }
    looks = [
        (2 * dataset + subject, 0, t, aoi_label(y))
        for dataset, rows in enumerate(cases.values())
        for subject, t, y in rows
    ]
    input_dir = write_experiment_tables(
        tmp_path, looks, [17.3, 31.9] * len(cases), [n // 2 for n in range(14)]
    )
    fits = jobs.fit_accuracy_logit(spark, input_dir).orderBy("dataset_id").collect()
    assert [fit.n for fit in fits] == [len(rows) for rows in cases.values()]
    assert fits[0][2:] == pytest.approx((0, 0, 0, 0.5))
    assert [fit[2:] for fit in fits[1:]] == [(None,) * 4] * 6


def wiener_deviance(decisions, separation, non_decision, bias, drift) -> float:
    """Compute a reference Wiener deviance by summing a long series expansion term by term."""
    log_lik = 0.0
    for rt_ms, is_upper in decisions:
        t, w, v = (
            rt_ms / 1000 - non_decision,
            1 - bias if is_upper else bias,
            -drift if is_upper else drift,
        )
        u = t / separation**2
        if u < 2:
            terms = (
                (w + 2 * k) * math.exp(-2 * k * (w + k) / u) for k in range(-40, 41)
            )
            log_lik += math.log(
                math.fsum(terms) / math.sqrt(2 * math.pi * u**3)
            ) - w * w / (2 * u)
        else:
            freqs = [k * math.pi for k in range(1, 40)]
            log_lik += math.log(
                sum(k * math.sin(k * w) * math.exp(-k * k * u / 2) for k in freqs)
            )
        log_lik -= 2 * math.log(separation) + v * separation * w + v * v * t / 2
    return -2 * log_lik


def test_diffusion_fits_satisfy_model_constraints(run, data_dir):
    query = """
        WITH looks AS (
            FROM aoi_timepoints WHERE trial_id IS NOT NULL AND aoi IS NOT NULL AND t_norm >= 0
            QUALIFY aoi_timepoint_id = min(aoi_timepoint_id) OVER (
                PARTITION BY administration_id, trial_id, t_norm)
        ), moved AS (
            FROM looks QUALIFY aoi IN ('target', 'distractor')
                AND aoi <> arg_min(aoi, t_norm) OVER (PARTITION BY administration_id, trial_id)
        ), decisions AS (
            SELECT administration_id, trial_id, min(t_norm) AS rt, arg_min(aoi, t_norm) AS aoi
            FROM moved GROUP BY ALL
        )
        SELECT subject_id, condition_name, rt, aoi = 'target'
        FROM decisions JOIN administrations USING (administration_id)
        LEFT JOIN trials USING (trial_id) LEFT JOIN trial_types USING (trial_type_id, dataset_id)
        WHERE rt > 100 AND subject_id IS NOT NULL
    """
    groups = defaultdict(list)
    for row in to_tuples(run_sql(query, data_dir)):
        groups[row[:2]].append(row[2:])
    fits = run(jobs.fit_drift_diffusion).result.collect()
    assert len(fits) == len(groups) and any(fit.deviance is not None for fit in fits)
    for fit in fits:
        decisions = groups[fit[:2]]
        assert fit[2:4] == (len(decisions), sum(is_upper for _, is_upper in decisions))
        if fit.n_trials < 5:
            assert fit[4:] == (None,) * 5
            continue
        assert fit.separation > 0 and 0 < fit.bias < 1
        assert 0 <= fit.non_decision < min(decisions)[0] / 1000
        assert fit.deviance == pytest.approx(
            wiener_deviance(decisions, *fit[4:8]), abs=1e-3
        )
        assert fit.deviance < wiener_deviance(decisions, 1, 0.1, 0.1, 1)


def test_diffusion_fit_recovers_simulation_parameters(spark, tmp_path):
    separation, non_decision, bias, drift = true_params = (1.6, 0.3, 0.4, 1.2)
    rng = np.random.default_rng(8)
    step = 1e-4
    looks = []
    for trial in range(1200):
        walk = bias * separation + np.cumsum(
            rng.normal(drift * step, step**0.5, 60_000)
        )
        crossing_index = np.argmax((walk <= 0) | (walk >= separation))
        rt_ms = round((non_decision + crossing_index * step) * 1000)
        looks += [
            (0, trial, 0, "other"),
            (0, trial, rt_ms, aoi_label(walk[crossing_index] > 0)),
        ]
    (fit,) = jobs.fit_drift_diffusion(
        spark, write_experiment_tables(tmp_path, looks)
    ).collect()
    assert fit[4:8] == pytest.approx(true_params, rel=0.12)


def test_smoothed_confidence_band_covers_true_curve_despite_subject_variance(
    spark, tmp_path
):
    def true_accuracy(t):
        return 0.5 + 0.3 / (1 + np.exp((700 - t) / 200))

    rng = np.random.default_rng(2)
    times = np.arange(-600, 2101, 50)
    looks = [
        (subject, trial, int(t), aoi_label(is_target))
        for subject, offset in enumerate(rng.uniform(-0.2, 0.2, 400))
        for trial in range(5)
        for t, is_target in zip(
            times, rng.random(len(times)) < true_accuracy(times) + offset
        )
    ]
    input_dir = write_experiment_tables(
        tmp_path, looks, datasets=[subject // 20 for subject in range(400)]
    )
    curves = jobs.smooth_timecourse(spark, input_dir).toPandas()
    expected = true_accuracy(curves.t_norm)
    assert (curves.t_norm.min(), curves.t_norm.max(), len(curves)) == (
        -500,
        2000,
        20 * 51,
    )
    assert 0.85 < expected.between(curves.ci_lower, curves.ci_upper).mean() < 0.999
    assert ((curves.fitted - expected) ** 2).mean() < (
        (curves.accuracy - expected) ** 2
    ).mean() / 2


def test_smoothing_handles_sparse_data(run, spark, tmp_path):
    valid_ci = expr("ci_lower BETWEEN 0 AND fitted AND ci_upper BETWEEN fitted AND 1")
    assert run(jobs.smooth_timecourse).result.select(valid_ci).distinct().collect() == [
        (True,)
    ]
    input_dir = write_experiment_tables(
        tmp_path, [(0, 0, 100, "target"), (0, 1, 100, "distractor")]
    )
    (point,) = jobs.smooth_timecourse(spark, input_dir).collect()
    assert (point.n, point.accuracy, point.fitted) == (1, 0.5, pytest.approx(0.5))
