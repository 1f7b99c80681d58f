"""Detect licence statements with a trained classifier and confirm them by template matching.

A multinomial logistic regression classifies each paragraph from its unigrams and bigrams. The
classes are the licence families and ``unknown``, which covers ordinary text and other licences. The
model's few thousand parameters are embedded in the query plan as literals, so scoring needs no join.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    element_at,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    pmod,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gazeloom.llm import licence_notices as notices
from gazeloom.llm.corpus import bounded_sample, select_keyed_texts, extract_words
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.workspace import releases_intermediates

UNKNOWN = "unknown"
CLASSES = [UNKNOWN, *notices.LICENCE_NAMES]

# Minimum fraction of a template's unigrams and bigrams a paragraph must contain to confirm a match.
CONFIRM_THRESHOLD = 0.8

_EXAMPLES_SCHEMA = "array<struct<family: string, text: string, variant: int>>"
_CALIBRATION_FOLD = "variant % 5 = 3"
_FRAGMENT_WORDS = 10

# Word count of the longest notice, which bounds the context needed around any of its wrapped lines.
_MAX_NOTICE_WORDS = max(
    len(re.findall(r"\w+", text))
    for texts in notices.NOTICES.values()
    for text in texts
)


@dataclass(frozen=True)
class LicenceModel:
    """N-gram weights and class biases, in ``CLASSES`` order, plus the n-grams of each template."""

    weights: dict[str, list[float]]
    biases: list[float]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _build_ngrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    bigrams = transform(next_words, lambda word, i: concat(words[i], lit(" "), word))
    return concat(words, bigrams)


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a ``grams`` column containing the unigrams and bigrams of ``text``."""
    tokenized_df = paragraphs.withColumn("words", extract_words(col("text")))
    return tokenized_df.withColumn("grams", _build_ngrams(col("words"))).drop("words")


def _template_overlap(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in ``grams``."""
    return array_max(
        transform(
            templates,
            lambda template: size(array_intersect(template, "grams")) / size(template),
        )
    )


def _generate_training_examples() -> Iterator[tuple[str, str, int]]:
    """Yield (family, text, variant) for each name/statement pair and for augmented sentences.

    Sentences are augmented by dropping up to one word. Long ones also yield fragments to simulate
    line wrapping, and versions with half the words dropped to simulate a summary.
    """
    for family, names in {
        **notices.LICENCE_NAMES,
        UNKNOWN: notices.OTHER_NAMES,
    }.items():
        for variant, statement in enumerate(notices.STATEMENT_TEMPLATES):
            yield from ((family, statement % name, variant) for name in names)
    for family, sentences in {
        **notices.NOTICES,
        UNKNOWN: notices.NEGATIVE_SENTENCES,
    }.items():
        for words in map(str.split, sentences):
            for variant in range(len(notices.STATEMENT_TEMPLATES)):
                drop_idx = 2 * variant + 7
                yield family, " ".join(
                    words[:drop_idx] + words[drop_idx + 1 :]
                ), variant
                if (
                    len(fragment := words[variant:][:_FRAGMENT_WORDS])
                    == _FRAGMENT_WORDS
                ):
                    yield family, " ".join(fragment), variant
                if len(words) > 1.5 * _FRAGMENT_WORDS:
                    sampled_indices = random.Random(variant).sample(
                        range(len(words)), len(words) // 2
                    )
                    yield family, " ".join(
                        words[i] for i in sorted(sampled_indices)
                    ), variant


def _create_examples_df(
    spark: SparkSession, rows: Iterator[tuple[str, str, int]]
) -> DataFrame:
    records = [dict(zip(("family", "text", "variant"), row)) for row in rows]
    examples_df = spark.range(1, numPartitions=1).select(
        inline(_typed_literal(records, _EXAMPLES_SCHEMA))
    )
    return _with_ngrams(examples_df)


def _build_template_ngrams(spark: SparkSession) -> dict[str, list[list[str]]]:
    texts = {
        family: notices.LICENCE_NAMES[family] + notices.NOTICES.get(family, [])
        for family in notices.LICENCE_NAMES
    }
    rows = _create_examples_df(
        spark, ((family, text, 0) for family in texts for text in texts[family])
    ).collect()
    return {
        family: [sorted(set(row.grams)) for row in rows if row.family == family]
        for family in texts
    }


def _sample_negative_paragraphs(
    docs: DataFrame, templates: list, max_paragraphs: int
) -> DataFrame:
    """Pick one paragraph per sampled document, drop template matches and number the rest from 0."""
    sampled_ids_df = bounded_sample(
        docs.select("doc_id").dropna().distinct(), "doc_id", max_paragraphs
    )
    sampled_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids_df), "doc_id", "semi")
        .dropna()
    )
    sampled_paragraph = expr("parts[int(pmod(xxhash64(doc_id), size(parts)))]")
    split_df = sampled_df.withColumn("parts", split("text", "\n"))
    paragraphs_df = _with_ngrams(
        split_df.groupBy("doc_id").agg(F.min(sampled_paragraph).alias("text"))
    )
    overlap = _template_overlap(_typed_literal(templates, "array<array<string>>"))
    scored_df = materialize_and_cleanup(
        paragraphs_df.select("doc_id", "grams", overlap.alias("overlap"))
    )
    row_idx = row_number().over(Window.orderBy("doc_id")) - 1
    return scored_df.where(col("overlap") < CONFIRM_THRESHOLD).select(
        row_idx.alias("variant"), "grams"
    )


@releases_intermediates
def fit_licence_model(docs: DataFrame, max_paragraphs: int = 1000) -> LicenceModel:
    """Train on the reference texts, with up to ``max_paragraphs`` negatives sampled from ``docs``.

    Each synthetic example is also augmented with a negative paragraph as context. One fifth of the
    variants and of the negatives is held out for probability calibration. If ``docs`` is empty, the
    model is trained on the synthetic examples only.
    """
    spark = docs.sparkSession
    templates = _build_template_ngrams(spark)
    synthetic_df = materialize_and_cleanup(
        _create_examples_df(spark, _generate_training_examples())
    )
    vocabulary = sorted(
        row[0] for row in synthetic_df.select(explode("grams")).distinct().collect()
    )
    negatives_df = materialize_and_cleanup(
        _sample_negative_paragraphs(docs, sum(templates.values(), []), max_paragraphs)
    )
    keyed_df = synthetic_df.withColumn(
        "setting", pmod(xxhash64("text"), max(negatives_df.count(), 1))
    )
    augmented_df = keyed_df.join(negatives_df.toDF("setting", "around"), "setting")
    examples_df = (
        synthetic_df.select("family", "variant", "grams")
        .unionByName(
            augmented_df.selectExpr(
                "family", "variant", "concat(grams, around) AS grams"
            )
        )
        .unionByName(negatives_df.withColumn("family", lit(UNKNOWN)))
        .withColumn(
            "label", array_position(lit(CLASSES), col("family")).cast("int") - 1
        )
    )
    examples_df = materialize_and_cleanup(
        examples_df.repartition(1).sortWithinPartitions("label", "variant", "grams")
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    )
    lr_model = estimator.fit(
        vectorizer.transform(examples_df.where(f"NOT {_CALIBRATION_FOLD}"))
    )
    weights = lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    biases = lr_model.interceptVector.toArray().round(4).tolist()
    model = LicenceModel(dict(zip(vocabulary, weights)), biases, templates)
    return _calibrate_model(model, examples_df.where(_CALIBRATION_FOLD))


def _calibrate_model(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Grid-search the temperature and ``unknown`` bias shift that minimize holdout log loss.

    As in Platt scaling, labels are smoothed according to the sample size. This keeps probabilities
    from saturating at 0 and 1 when every example is classified correctly.
    """
    smoothing = 1 / (holdout.count() + 2)
    grid_df = (
        materialize_and_cleanup(
            holdout.select("label", _compute_logits(model).alias("raw"))
        )
        .withColumn("shift", explode(expr("transform(sequence(-6, 6), n -> n / 2)")))
        .withColumn(
            "heat", explode(expr("transform(sequence(-4, 4), n -> pow(2, n / 3))"))
        )
        .withColumn(
            "logits", expr("transform(raw, (z, n) -> (z + IF(n = 0, shift, 0)) / heat)")
        )
    )
    logsumexp_sql = "ln(aggregate(logits, 0D, (sum, z) -> sum + exp(z)))"
    mean_logit_sql = "aggregate(logits, 0D, (sum, z) -> sum + z) / size(logits)"
    loss = expr(
        f"avg({logsumexp_sql} - {1 - smoothing}D * logits[label] - {smoothing}D * {mean_logit_sql})"
    )
    losses_df = grid_df.groupBy("shift", "heat").agg(loss.alias("loss"))
    best_params = losses_df.orderBy("loss", "shift", "heat").first()
    biases = [model.biases[0] + best_params.shift, *model.biases[1:]]
    return replace(model, biases=biases, temperature=best_params.heat)


def _compute_logits(model: LicenceModel) -> Column:
    """Compute the per-class logits for ``grams``.

    Spark map lookups are linear scans, so weights are hash-bucketed into maps of about one entry.
    """
    buckets = [{} for _ in model.weights]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    lookup_table = _typed_literal(buckets, "array<map<string, array<double>>>")

    def get_weights(ngram: Column) -> Column:
        return try_element_at(
            get(lookup_table, (crc32(ngram) % len(buckets)).cast("int")), ngram
        )

    def add_weights(logits: Column, ngram: Column) -> Column:
        return zip_with(
            logits, get_weights(ngram), lambda logit, weight: logit + weight
        )

    in_vocab_ngrams = array_distinct(
        F.filter("grams", lambda ngram: get_weights(ngram).isNotNull())
    )
    return aggregate(
        in_vocab_ngrams, _typed_literal(model.biases, "array<double>"), add_weights
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add the predicted ``family``, its ``probability`` and the ``overlap`` with its templates."""
    scored_df = _with_ngrams(paragraphs).withColumn("logits", _compute_logits(model))
    max_logit_df = scored_df.withColumn("top", array_max("logits"))
    softmax_denominator_sql = f"aggregate(logits, 0D, (sum, z) -> sum + exp((z - top) / {model.temperature}D))"
    family = element_at(lit(CLASSES), expr("int(array_position(logits, top))"))
    predictions_df = max_logit_df.withColumns(
        {"family": family, "probability": 1 / expr(softmax_denominator_sql)}
    )
    templates = _typed_literal(model.templates, "map<string, array<array<string>>>")
    family_templates = try_element_at(templates, col("family"))
    return predictions_df.withColumn("overlap", _template_overlap(family_templates))


def _split_paragraphs(docs: DataFrame, paragraph_break: str) -> DataFrame:
    """Explode documents into numbered paragraphs with ``before`` and ``after`` context columns."""
    paragraphs_sql = f"""inline(transform(parts, (part, n) -> struct(
        n AS paragraph_no,
        part AS text,
        concat_ws(' ', slice(parts, greatest(n - {_MAX_NOTICE_WORDS}, 0) + 1, least(n, {_MAX_NOTICE_WORDS}))) AS before,
        concat_ws(' ', slice(parts, n + 2, {_MAX_NOTICE_WORDS})) AS after)))"""
    split_df = select_keyed_texts(docs).withColumn(
        "parts", split("text", paragraph_break)
    )
    return split_df.selectExpr("document", paragraphs_sql)


def _cross_paragraph_overlap(model: LicenceModel) -> Column:
    """Return the template overlap including surrounding text, or null if ``family`` is unconfirmed.

    Related families share most of their wording, so only the best match that meets the threshold is
    used. Matches are ranked by n-grams shared with the paragraph itself, then by overlap, then by
    template length.
    """
    templates_by_family = model.templates
    records = [
        {"family": family, "own": ngrams}
        for family in templates_by_family
        for ngrams in templates_by_family[family]
    ]
    templates = _typed_literal(
        records, "array<struct<family: string, own: array<string>>>"
    )
    words_before = reverse(
        F.slice(reverse(extract_words(col("before"))), 1, _MAX_NOTICE_WORDS)
    )
    words_after = F.slice(extract_words(col("after")), 1, _MAX_NOTICE_WORDS)
    words = concat(words_before, extract_words(col("text")), words_after)

    def find_best_match(context_ngrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            template_ngrams = template.own
            return struct(
                size(array_intersect("grams", template_ngrams)).alias("explained"),
                (
                    size(array_intersect(context_ngrams, template_ngrams))
                    / size(template_ngrams)
                ).alias("overlap"),
                size(template_ngrams).alias("n_grams"),
                (template.family == col("family")).alias("predicted"),
            )

        scores = transform(templates, score_template)
        return array_max(
            F.filter(scores, lambda score: score.overlap >= CONFIRM_THRESHOLD)
        )

    def get_confirmed_overlap(best_match: Column) -> Column:
        return when(
            best_match.predicted & (best_match.explained > 0), best_match.overlap
        )

    # Use a single-element array so each step is evaluated once, and only for rows that need it.
    return transform(
        transform(transform(array(words), _build_ngrams), find_best_match),
        get_confirmed_overlap,
    )[0]


def scan_licences(
    docs: DataFrame, model: LicenceModel, paragraph_break: str = "\n"
) -> DataFrame:
    """Classify every paragraph of every document; ``paragraph_break`` is a regular expression.

    Returns one row per document: ``doc_id``, ``text_hash``, ``findings`` and ``licences``. Each
    finding is a paragraph classified as a licence family, with its zero-based ``paragraph_no``,
    ``family``, calibrated ``probability``, ``overlap`` with the family's best-matching template,
    and ``confirmed`` (whether the overlap meets the threshold). ``licences`` lists the confirmed
    families sorted by name. Notices are often line-wrapped, so a paragraph below the threshold is
    rechecked with its surrounding words; if that confirms it, ``overlap`` includes that context.

    Null and empty texts have no findings, and long texts are not truncated. Ties between classes
    are broken by ``CLASSES`` order. Duplicate rows count as one document, and ids may be null.
    """
    paragraphs_df = _classify_paragraphs(
        _split_paragraphs(docs, paragraph_break), model
    )
    context_overlap = when(
        col("overlap") < CONFIRM_THRESHOLD, _cross_paragraph_overlap(model)
    )
    paragraphs_df = paragraphs_df.withColumn(
        "overlap", coalesce(context_overlap, "overlap")
    )
    is_confirmed = (col("overlap") >= CONFIRM_THRESHOLD).alias("confirmed")
    finding = struct("paragraph_no", "family", "probability", "overlap", is_confirmed)
    findings = sort_array(collect_set(when(col("family") != UNKNOWN, finding)))
    licences_sql = (
        "sort_array(array_distinct(filter(findings, found -> found.confirmed).family))"
    )
    findings_df = paragraphs_df.groupBy("document").agg(findings.alias("findings"))
    return findings_df.selectExpr(
        "document.*", "findings", f"{licences_sql} AS licences"
    )
