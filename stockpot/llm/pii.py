"""PII detection and redaction using only built-in DataFrame functions."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.boosting import BoostedTrees
from stockpot.llm.corpus import text_or_empty
from stockpot.llm.expressions import nested_literal, let, prefix_scan, expand_struct
from stockpot.llm.pii_candidates import (
    BASE_GENERATORS,
    EXTENDED_GENERATORS,
    features,
    generate_candidates,
)
from stockpot.llm.pii_examples import generate_synthetic_examples

# Minimum fraction of a candidate that a labelled span must cover for the candidate to be labelled positive.
_COVERAGE_THRESHOLD = 0.8
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class PiiModel:
    """A calibrated boosted-tree classifier and the redaction probability threshold for each candidate kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, at which the accepted candidates reach the target ``precision``."""
    cutoffs = [0.5, *np.nextafter(np.unique(probs[~labels & (probs >= 0.5)]), 2)]
    return float(
        next(
            cutoff
            for cutoff in cutoffs
            if labels[probs >= cutoff].sum() >= precision * (probs >= cutoff).sum()
        )
    )


def fit_pii_model(
    labelled_df: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Train a model on rows of ``text`` and ground-truth ``spans`` with ``start`` and ``end`` offsets in code points.

    A span may also list its ``kinds``, which helps the model distinguish, for example, account and phone numbers.
    Candidate generation and feature extraction run in Spark, and at most ``max_candidates`` candidates are collected to
    the driver. The sample is split by text hash: about 75% trains the trees, and the holdout set is used to calibrate
    them and to tune each kind's threshold for the target ``precision``.
    """
    candidate = F.col("candidate")
    has_kinds = "kinds" in labelled_df.schema["spans"].dataType.elementType.names

    def covers_candidate(span: Column) -> Column:
        overlap = F.least(span["end"], candidate["end"]) - F.greatest(
            span["start"], candidate["start"]
        )
        is_partial = overlap < span["end"] - span["start"]
        is_kind_compatible = (
            is_partial | F.array_contains(span["kinds"], candidate["kind"])
            if has_kinds
            else F.lit(True)
        )
        return is_kind_compatible & (
            overlap >= _COVERAGE_THRESHOLD * (candidate["end"] - candidate["start"])
        )

    sample = (
        labelled_df.select(
            F.xxhash64("text").alias("draw"), "spans", text_or_empty().alias("text")
        )
        .withColumn(
            "candidate",
            F.explode(generate_candidates(F.col("text"), EXTENDED_GENERATORS)),
        )
        .select(
            "draw",
            candidate["start"],
            candidate["kind"],
            F.coalesce(F.exists("spans", covers_candidate), F.lit(False)),
            features(candidate),
        )
        .toDF("draw", "start", "kind", "label", "features")
        .orderBy("draw", "start", "kind", "label", "features")
        .take(max_candidates)
    )
    text_hashes, _, kinds, labels, feature_matrix = (
        np.array([row[column] for row in sample]) for column in range(5)
    )
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0
    if len(set(labels[is_holdout])) < 2 or len(set(labels[~is_holdout])) < 2:
        raise ValueError("The labelled texts hold too few true and false candidates")
    trees = BoostedTrees.fit(
        feature_matrix[~is_holdout], labels[~is_holdout]
    ).calibrated(feature_matrix[is_holdout], labels[is_holdout])
    probs = trees.predict(feature_matrix)
    holdout_masks = {
        generator.kind: is_holdout & (kinds == generator.kind)
        for generator in EXTENDED_GENERATORS
    }
    return PiiModel(
        trees,
        {
            kind: _find_precision_threshold(probs[mask], labels[mask], precision)
            for kind, mask in holdout_masks.items()
        },
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset preceding each of the sorted spans, followed by the overall maximum."""
    return prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def _select_spans(candidates: Column, model: PiiModel) -> Column:
    """Return the valid base matches, plus accepted candidates not already covered by a base match or a longer span."""
    thresholds = nested_literal(model.thresholds, "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        is_base = candidate["kind"].isin(
            [generator.kind for generator in BASE_GENERATORS]
        )
        score = F.when(is_base, candidate["valid"].cast("double")).otherwise(
            let(features(candidate), model.trees.probability)
        )
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        sort_key = candidate["start"], -candidate["end"], ~is_base
        return F.struct(
            F.struct(*sort_key),
            F.struct(*fields, is_base.alias("base"), score.alias("score")).alias(
                "span"
            ),
        )

    def is_accepted(span: Column) -> Column:
        return span["score"] >= F.coalesce(thresholds[span["kind"]], F.lit(1.0))

    def drop_covered_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["base"] | (span["end"] > max_ends[index]),
            )

        return let(_running_max_end(spans), filter_by_max_end)

    return let(
        F.filter(
            F.sort_array(F.transform(candidates, score_candidate))["span"], is_accepted
        ),
        drop_covered_spans,
    )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add a ``spans`` column listing the PII detected in each text, sorted by start offset.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a ``score``. Valid
    email addresses, IP addresses, card numbers and international phone numbers are ``base`` spans and always included.
    The extended generators produce possibly overlapping candidates of other kinds, such as account numbers, secrets,
    street addresses and names. Boosted trees score these on format and context, and those that meet their threshold are
    included unless a base span or a longer span covers them. Ties between identical ranges are broken alphabetically by
    kind. If no ``model`` is given, one is trained on synthetic examples.

    Null or empty texts have no spans. Long texts are scanned in linear time without truncation. Every row is scanned,
    including duplicates, and other columns are preserved. Detection needs no shuffle, and empty input gives empty output.
    """
    model = model or fit_pii_model(generate_synthetic_examples(docs.sparkSession))
    spans = _select_spans(
        generate_candidates(text_or_empty(), BASE_GENERATORS + EXTENDED_GENERATORS),
        model,
    )
    return expand_struct(docs, F.struct(spans.alias("spans")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null.
    """

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 uses a fixed four bytes per code point, so the cost of a slice does not grow with its offset.
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""), trailing_text
        )

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
