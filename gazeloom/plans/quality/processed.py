"""Pre-load validation of the common tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from gazeloom import filesystem
from gazeloom.functions import bitmaps
from gazeloom.functions.arithmetic import ceil_div, floor_div
from gazeloom.operators.joins import join_null_safe
from gazeloom.operators.reshape import union_by_name
from gazeloom.operators.time_words import aggregate_time_bitmaps
from gazeloom.plans.quality.rules import (
    RULE_COLUMNS,
    count_violations,
    find_violations,
    get_applicable_rules,
)
from gazeloom.schemas import COMMON_TABLES, CORE_TABLES, STEP_MS, get_primary_key
from gazeloom.session import run_concurrently, enable_skew_join_optimization
from gazeloom.sources.tables import (
    create_literal_table,
    read_table,
    read_tables,
    table_path,
)
from gazeloom.store import Store
from gazeloom.workspace import materialize, releases_intermediates


def _find_schema_issues(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[str, str, str]]:
    """Yield (table, severity, message) for each missing table, missing column or type mismatch."""
    for table, schema in COMMON_TABLES.items():
        if table not in tables:
            yield table, (
                "error" if table in CORE_TABLES else "warning"
            ), "the table is absent"
            continue
        dtypes = dict(tables[table].dtypes)
        for column, expected in schema.items():
            if dtypes.get(column) != expected:
                yield table, "error", f"{column} is {dtypes.get(column, 'absent')}, not {expected}"


def _cast_to_declared_schema(
    spark: SparkSession, table: str, source_df: DataFrame | None
) -> DataFrame:
    """Cast a table to its declared schema.

    Missing columns and failed casts become null. A missing table becomes an empty DataFrame.
    """
    df = spark.range(0).select() if source_df is None else source_df
    dtypes = dict(df.dtypes)

    def build_cast_expr(column: str, data_type: str) -> str:
        if dtypes.get(column) == data_type:
            return column
        value = column if column in dtypes else "NULL"
        is_fractional = dtypes.get(column, "").startswith(
            ("float", "double", "decimal")
        )
        return f"try_cast({value if is_fractional else f'string({value})'} AS {data_type}) AS {column}"

    return df.selectExpr(*starmap(build_cast_expr, COMMON_TABLES[table].items()))


def _find_id_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a warning for each table whose ids are not exactly 0 through ``n_rows - 1``."""
    ids = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", f"{get_primary_key(name)} AS id")
        for name, df in tables.items()
    )
    bitmap_stats = ids.groupBy("table_name", bitmaps.word_index("id")).agg(
        bit_count(bit_or(bitmaps.bit_mask("id"))).alias("n_ids"),
        *map(expr, ("count(*) AS n_rows", "min(id) AS least", "max(id) AS greatest")),
    )
    is_dense = "sum(n_ids) = sum(n_rows) AND min(least) = 0 AND max(greatest) = sum(n_rows) - 1"
    density_checks = bitmap_stats.groupBy("table_name").agg(
        expr(f"{is_dense} AS dense")
    )
    return density_checks.where("dense IS NOT TRUE").selectExpr(
        "table_name",
        "'warning' AS severity",
        "'the ids are not dense from 0' AS finding",
    )


@releases_intermediates
def validate_processed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each primary key, foreign key, not-null and domain rule.

    Returns every rule for the five core tables, even if their schemas are invalid: columns of the
    wrong type are validated after a best-effort cast. Writes ``findings`` (missing tables, column
    mismatches and id gaps), ``violations`` (the invalid rows), a ``summary`` that also covers any
    other common tables present, and a single-row ``verdict``.
    """
    enable_skew_join_optimization(spark)
    paths = {name: table_path(data_dir, name) for name in COMMON_TABLES}
    paths = {
        name: path for name, path in paths.items() if filesystem.exists(spark, path)
    }
    if not paths:
        raise FileNotFoundError(f"There are no common tables in {data_dir}.")
    inputs = dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda path: spark.read.parquet(path), paths.values()
            ),
        )
    )
    schema_issues = list(_find_schema_issues(inputs))
    invalid_tables = {
        table for table, severity, _ in schema_issues if severity == "error"
    }
    tables = {
        name: _cast_to_declared_schema(spark, name, inputs.get(name))
        for name in (*CORE_TABLES, *inputs)
    }

    schema_findings = create_literal_table(
        spark, ("table_name", "severity", "finding"), schema_issues
    )
    draft = Store.for_job(spark, out_dir, "validation").draft(
        {
            "findings": schema_findings.unionByName(_find_id_gaps(tables)),
            "violations": find_violations(tables),
        }
    )
    violations = draft.read("violations")
    core_rules = get_applicable_rules(CORE_TABLES)
    rule_rows = [
        (
            rule.table,
            rule.column,
            rule.kind,
            "core" if rule in core_rules else "further",
        )
        for rule in get_applicable_rules(tables)
    ]
    summary = (
        create_literal_table(spark, (*RULE_COLUMNS, "scope"), rule_rows)
        .join(count_violations(violations), list(RULE_COLUMNS), "left")
        .fillna(0, ["n_violations"])
    )
    verdict = violations.agg(
        ((count("*") == 0) & lit(not invalid_tables)).alias("passed"),
        count("*").alias("n_violations"),
        lit(len(invalid_tables)).alias("n_broken_tables"),
    )
    store = draft.add({"summary": summary, "verdict": verdict}).commit()
    return store.read("summary").where("scope = 'core'").drop("scope")


@releases_intermediates
def quarantine_orphan_timepoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split timepoints into ``accepted`` and ``quarantine`` tables and return the quarantined rows.

    Foreign keys are checked once per administration and trial rather than once per timepoint. Only
    invalid pairs are joined back, which avoids shuffling the timepoints when there are few of them.
    """
    timepoints, administrations, trials, trial_types = read_tables(
        spark, data_dir, "aoi_timepoints", "administrations", "trials", "trial_types"
    )
    join_keys = ["administration_id", "trial_id"]
    reason = (
        when(col("dataset_id").isNull(), "no_administration")
        .when(col("known_trial").isNull(), "no_trial")
        .when(col("type_dataset").isNull(), "no_trial_type")
        .when(col("type_dataset") != col("dataset_id"), "other_dataset")
    )
    invalid_pairs = materialize(
        timepoints.select(*join_keys)
        .distinct()
        .join(administrations, "administration_id", "left")
        .join(trials.withColumn("known_trial", lit(True)), "trial_id", "left")
        .join(
            trial_types.withColumnRenamed("dataset_id", "type_dataset"),
            "trial_type_id",
            "left",
        )
        .select(*join_keys, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )
    tables = {
        "accepted": join_null_safe(timepoints, invalid_pairs, join_keys, "left_anti"),
        "quarantine": join_null_safe(timepoints, invalid_pairs, join_keys, "inner"),
    }
    store = Store.for_job(spark, out_dir, "screened-timepoints").publish(tables)
    return store.read("quarantine").select("aoi_timepoint_id", *join_keys, "reason")


def check_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts for resampled trials that do not have exactly one row every 25 ms."""
    trial_keys = ["administration_id", "trial_id"]
    t_norm = col("t_norm").cast("bigint")
    timepoints = read_table(spark, data_dir, "aoi_timepoints").dropna(subset=trial_keys)
    time_bitmaps = aggregate_time_bitmaps(
        timepoints,
        trial_keys,
        F.min(t_norm).alias("first_t"),
        F.max(t_norm).alias("last_t"),
    )
    n_expected = (
        floor_div(F.max("last_t"), STEP_MS) - ceil_div(F.min("first_t"), STEP_MS) + 1
    )
    issue_counts = time_bitmaps.groupBy(*trial_keys).agg(
        expr("sum(IF(phase IS NULL, n_rows, 0)) AS n_null"),
        expr("sum(IF(phase > 0, n_rows, 0)) AS n_off_grid"),
        expr("zeroifnull(sum(n_rows - n_times)) AS n_repeated"),
        zeroifnull(n_expected - expr("sum(IF(phase = 0, n_times, 0))")).alias(
            "n_skipped"
        ),
    )
    return issue_counts.where("n_null + n_off_grid + n_repeated + n_skipped > 0")
