"""Validation rules for the common tables, and detection of rows that violate them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, count, count_if, when

from gazeloom import schemas
from gazeloom.functions import bitmaps
from gazeloom.operators.reshape import union_by_name
from gazeloom.schemas import COMMON_TABLES, get_primary_key
from gazeloom.store import Store
from gazeloom.workspace import materialize

RULE_COLUMNS = ("table_name", "column_name", "rule")


@dataclass(frozen=True)
class ValidationRule:
    """A constraint on a single column. Nulls are violations unless the rule is ``optional``."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    values: tuple[str, ...] = ()
    optional: bool = False

    @property
    def holds_ids(self) -> bool:
        """Whether the column is a primary key or a foreign key to ``parent``."""
        return self.kind in ("key", "reference")

    @property
    def flag(self) -> str:
        """The name of the column that flags duplicate primary keys or orphaned foreign keys."""
        return f"_{self.column}_{self.kind}"

    def tag_if_broken(self, available_cols: Collection[str]) -> str:
        """Return SQL that yields a struct identifying the rule for violating rows, else null.

        Duplicate and orphaned keys cannot be detected from a single row, so those checks use the
        ``flag`` column if it is in ``available_cols``.
        """
        predicates = ["false" if self.optional else f"{self.column} IS NULL"]
        if self.values:
            predicates.append(
                f"{self.column} NOT IN ({', '.join(map(repr, self.values))})"
            )
        if self.flag in available_cols:
            predicates.append(self.flag)
        fields = zip((self.table, self.column, self.kind), RULE_COLUMNS)
        fields_sql = ", ".join(f"'{value}' AS {name}" for value, name in fields)
        return f"IF({' OR '.join(predicates)}, struct({fields_sql}), NULL)"


VALIDATION_RULES = (
    *(ValidationRule(table, get_primary_key(table), "key") for table in COMMON_TABLES),
    ValidationRule("administrations", "dataset_id", "reference", "datasets"),
    ValidationRule("administrations", "subject_id", "reference", "subjects"),
    ValidationRule("stimuli", "dataset_id", "reference", "datasets"),
    ValidationRule("trial_types", "dataset_id", "reference", "datasets"),
    ValidationRule("trial_types", "target_id", "reference", "stimuli"),
    ValidationRule("trial_types", "distractor_id", "reference", "stimuli"),
    ValidationRule(
        "trial_types",
        "aoi_region_set_id",
        "reference",
        "aoi_region_sets",
        optional=True,
    ),
    ValidationRule("trials", "trial_type_id", "reference", "trial_types"),
    ValidationRule("aoi_timepoints", "trial_id", "reference", "trials"),
    ValidationRule(
        "aoi_timepoints", "administration_id", "reference", "administrations"
    ),
    ValidationRule("xy_timepoints", "trial_id", "reference", "trials"),
    ValidationRule(
        "xy_timepoints", "administration_id", "reference", "administrations"
    ),
    ValidationRule("administrations", "subject_id", "required"),
    ValidationRule("trials", "trial_order", "required"),
    ValidationRule("aoi_timepoints", "t_norm", "required"),
    ValidationRule("xy_timepoints", "t_norm", "required"),
    ValidationRule("subjects", "sex", "domain", values=schemas.SEXES),
    ValidationRule(
        "administrations", "lab_age_units", "domain", values=schemas.AGE_UNITS
    ),
    ValidationRule(
        "administrations", "coding_method", "domain", values=schemas.CODING_METHODS
    ),
    ValidationRule("stimuli", "stimulus_novelty", "domain", values=schemas.NOVELTIES),
    ValidationRule("trial_types", "target_side", "domain", values=schemas.SIDES),
    ValidationRule("aoi_timepoints", "aoi", "domain", values=schemas.AOIS),
)


def get_applicable_rules(tables: Collection[str]) -> list[ValidationRule]:
    """Return the rules that can be evaluated with the given tables."""
    return [
        rule
        for rule in VALIDATION_RULES
        if rule.table in tables and rule.parent in (None, *tables)
    ]


def references_of(table: str) -> list[ValidationRule]:
    """Return the foreign key rules for a table."""
    return [rule for rule in VALIDATION_RULES if rule.table == table and rule.parent]


def find_violations(
    tables: Mapping[str, DataFrame], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per invalid row and violated rule, with the row's id and contents as JSON.

    Primary and foreign keys are scoped by ``scope_cols``, such as the study. The first pass over
    all tables finds duplicate and orphaned keys. The second selects the invalid rows, joining only
    where such keys were found, so valid timepoint tables are never shuffled.
    """
    rules = get_applicable_rules(tables)
    key_violations = materialize(_find_key_violations(tables, rules, scope_cols))
    table_flags = key_violations.groupBy("_owner").agg(
        bool_or("_repeats"), bool_or(col("_unknown") != 0)
    )
    flag_rows = table_flags.collect()
    tables_with_duplicates = {
        name for name, has_duplicates, _ in flag_rows if has_duplicates
    }
    tables_with_missing_ids = {
        name for name, _, has_missing_ids in flag_rows if has_missing_ids
    }

    def find_table_violations(table: str) -> DataFrame:
        df, table_rules = tables[table], [rule for rule in rules if rule.table == table]
        for rule in table_rules:
            if rule.kind == "key" and table in tables_with_duplicates:
                df = _flag_duplicate_keys(df, rule, scope_cols)
            elif rule.parent in tables_with_missing_ids:
                df = _flag_orphans(df, rule, key_violations, scope_cols)
        tags_sql = ", ".join(rule.tag_if_broken(df.columns) for rule in table_rules)
        return df.where(f"coalesce({tags_sql}) IS NOT NULL").selectExpr(
            *scope_cols,
            f"inline(array_compact(array({tags_sql})))",
            f"{get_primary_key(table)} AS row_id",
            f"to_json(struct({', '.join(COMMON_TABLES[table])})) AS row",
        )

    return union_by_name(map(find_table_violations, tables))


def count_violations(
    violations: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the violation count and minimum row id for each violated rule."""
    return violations.groupBy(*scope_cols, *RULE_COLUMNS).agg(
        count("*").alias("n_violations"), F.min("row_id").alias("first_id")
    )


def publish_validated(
    store: Store,
    tables: Mapping[str, DataFrame],
    referred_to: Mapping[str, DataFrame] | None = None,
) -> Store:
    """Publish tables along with the ``violations`` found in the written data and their ``summary``.

    ``referred_to`` provides parent tables stored elsewhere, used to resolve foreign keys.
    """
    draft = store.draft(tables)
    staged_tables = {name: draft.read(name) for name in tables if name in COMMON_TABLES}
    violations = find_violations({**(referred_to or {}), **staged_tables})
    draft.add({"violations": violations.where(col("table_name").isin(*staged_tables))})
    return draft.add({"summary": count_violations(draft.read("violations"))}).commit()


def _find_key_violations(
    tables: Mapping[str, DataFrame],
    rules: Sequence[ValidationRule],
    scope_cols: Sequence[str],
) -> DataFrame:
    """Compare primary keys with the foreign keys that reference them, using 64-bit bitmap words.

    Returns the words of each ``_owner`` table that contain duplicate primary keys (``_repeats``)
    or referenced ids that are missing from the table (``_unknown``).
    """

    def unpivot_keys(table: str) -> DataFrame:
        key_structs = [
            f"('{rule.parent or table}' AS _owner, {rule.column} AS _id, {not rule.parent} AS _own)"
            for rule in rules
            if rule.table == table and rule.holds_ids
        ]
        return tables[table].selectExpr(
            *scope_cols, f"inline(array({', '.join(key_structs)}))"
        )

    is_primary_key = col("_own")
    id_mask = bitmaps.bit_mask("_id")
    primary_key_bits = bit_or(when(is_primary_key, id_mask).otherwise(0))
    return (
        union_by_name(map(unpivot_keys, tables))
        .where("_id IS NOT NULL")
        .groupBy(*scope_cols, "_owner", bitmaps.word_index("_id").alias("_word"))
        .agg(
            (count_if(is_primary_key) > bit_count(primary_key_bits)).alias("_repeats"),
            bit_or(id_mask).bitwiseXOR(primary_key_bits).alias("_unknown"),
        )
        .where("_repeats OR _unknown != 0")
    )


def _flag_duplicate_keys(
    df: DataFrame, rule: ValidationRule, scope_cols: Sequence[str]
) -> DataFrame:
    key_cols = [*scope_cols, rule.column]
    duplicate_keys = (
        df.groupBy(*key_cols).agg((count("*") > 1).alias(rule.flag)).where(rule.flag)
    )
    return df.join(duplicate_keys, key_cols, "left")


def _flag_orphans(
    df: DataFrame,
    rule: ValidationRule,
    key_violations: DataFrame,
    scope_cols: Sequence[str],
) -> DataFrame:
    missing_id_bitmaps = key_violations.where(col("_owner") == rule.parent).select(
        *scope_cols, "_word", "_unknown"
    )
    indexed = df.withColumn("_word", bitmaps.word_index(rule.column))
    is_orphan = bitmaps.has(col("_unknown"), rule.column)
    joined = indexed.join(missing_id_bitmaps, [*scope_cols, "_word"], "left")
    return joined.withColumn(rule.flag, is_orphan).drop("_unknown")
