from collections import defaultdict
from statistics import fmean

import pytest

from stockpot.functions.stemming import stem
from stockpot.operators import scoring
from stockpot.plans import datasets, evaluation
from stockpot.storage import Store
from tests import plain
from tests.support import assert_same_rows, index_by, read_text_report

# Example words from the Porter stemmer paper, as word:final_stem pairs.
STEMS = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
    sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss fizzed:fizz
    failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration valenci:valenc
    digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog
    vietnamization:vietnam operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form electrical:electr
    goodness:good revival:reviv allowance:allow airliner:airlin gyroscopic:gyroscop defensible:defens
    irritant:irrit replacement:replac dependent:depend adoption:adopt communism:commun activate:activ
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""


def test_stem_matches_published_examples():
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert {word: stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("generated", "truth", "scores"),
    [
        ("a b c d", "A B C D", (1, 1, 0.9921875)),
        ("a b x d", "a b c d", (0.188030, 0.75, 0.638889)),
        ("", "a b c d", (0, 0, 0)),
        ("", "", (0, 0, 0)),
        ("mix pans", "stir pan", (0, 0.5, 0.9375)),
        ("mix mix", "blend stir", (0, 0, 0.9375)),
        ("stir", "blend", (0, 0, 0)),
    ],
)
def test_scores_match_known_values(spark, generated, truth, scores):
    pairs_df = spark.createDataFrame(
        [(generated, truth)], "generated_text string, true_text string"
    )
    scored_df = scoring.with_meteor(
        scoring.with_rouge(scoring.with_bleu(pairs_df)),
        [("stir", "mix"), ("blend", "mix")],
    )
    assert scored_df.select("bleu4", "rouge_l", "meteor").collect()[0] == pytest.approx(
        scores, abs=1e-6
    )


def get_evaluation_pairs(tables):
    generations = tables.keyed("generations")
    return [
        generations[pair["generation_id"]] | pair
        for pair in tables.sql("pair_with_truth")
    ]


def group_by_run(pairs):
    runs = defaultdict(list)
    for pair in sorted(pairs, key=lambda pair: pair["generation_id"]):
        runs[pair["run_id"]].append(pair)
    return runs


def scorecards(tables, pairs, *optional_columns):
    synonyms = frozenset(tables.keywords("synonym"))
    perplexity_by_id = index_by(tables.sql("sequence_perplexity"), "generation_id")
    for run_id, run_pairs in group_by_run(pairs).items():
        texts = [(pair["generated_text"], pair["true_text"]) for pair in run_pairs]
        perplexities = list(
            filter(
                None,
                (
                    perplexity_by_id.get(pair["generation_id"], {}).get("perplexity")
                    for pair in run_pairs
                ),
            )
        )
        titled_count = sum(text.lstrip().startswith("TITLE:") for text, _ in texts)
        metrics = {
            "run_id": run_id,
            "pairs": len(run_pairs),
            "dishes": len({pair["recipe_id"] for pair in run_pairs}),
            "bleu4": fmean(plain.bleu(*pair) for pair in texts),
            "rouge_l": fmean(plain.rouge(*pair)["score"] for pair in texts),
            "meteor": fmean(plain.meteor(*pair, synonyms)["score"] for pair in texts),
            "perplexity": fmean(perplexities) if perplexities else None,
            "title_f1": 2 * titled_count / (len(run_pairs) + titled_count),
            "error_rate": 100 * fmean(plain.is_malformed(text) for text, _ in texts),
        }
        yield {
            name: metrics[name]
            for name in metrics
            if name in optional_columns
            or name not in ("dishes", "title_f1", "error_rate")
        }


def test_rouge_matches_full_lcs_table_reference(spark, tables):
    expected = [
        {
            "generation_id": pair["generation_id"],
            **plain.rouge(pair["generated_text"], pair["true_text"]),
        }
        for pair in get_evaluation_pairs(tables)
    ]
    assert_same_rows(evaluation.rouge_l(spark, tables.dir), expected)


def test_meteor_matches_brute_force_reference(spark, tables):
    synonyms = frozenset(tables.keywords("synonym"))
    expected = [
        {
            "generation_id": pair["generation_id"],
            **plain.meteor(pair["generated_text"], pair["true_text"], synonyms),
        }
        for pair in get_evaluation_pairs(tables)
    ]
    assert_same_rows(evaluation.meteor(spark, tables.dir), expected)


def test_raw_output_is_scored_per_run(spark, tables):
    assert_same_rows(
        evaluation.run_scoring_raw(spark, tables.dir),
        scorecards(tables, get_evaluation_pairs(tables), "error_rate"),
    )


def test_titled_output_is_scored_and_reported_per_run(spark, tables, output):
    pairs = [
        pair | {"generated_text": plain.titled(pair) or ""}
        for pair in get_evaluation_pairs(tables)
    ]
    expected = list(scorecards(tables, pairs, "title_f1"))
    assert_same_rows(evaluation.run_scoring(spark, tables.dir, output), expected)
    reports_dir = Store(spark, output).latest("score_reports")
    runs = group_by_run(pairs)
    for metrics in expected:
        scores, recipes = read_text_report(
            f"{reports_dir}/run_id={metrics['run_id']}"
        ).split("\nGenerated Recipes:\n")
        assert scores.startswith(
            f"Model Performance Scores:\nBLEU-4: {metrics['bleu4']:.4f}\nROUGE-L: "
        )
        assert recipes == "".join(
            plain.block(pair, pair["generated_text"]) + "\n"
            for pair in runs[metrics["run_id"]]
        )


def test_only_named_dishes_are_scored(spark, tables):
    target_ids = {
        row.matched_id
        for row in datasets.select_named_targets(spark, tables.dir).collect()
    }
    pairs = [
        pair for pair in get_evaluation_pairs(tables) if pair["recipe_id"] in target_ids
    ]
    assert pairs
    assert_same_rows(
        evaluation.run_scoring_named(spark, tables.dir),
        scorecards(tables, pairs, "dishes", "error_rate"),
    )


def test_repair_effect_scores_each_output_variant(spark, tables):
    templates = tables.keywords("template")
    variants = {
        "raw": lambda pair: pair["generated_text"],
        "titled": lambda pair: plain.titled(pair) or "",
        "repaired": lambda pair: plain.repaired(pair, templates)[1],
    }
    expected = [
        {
            "run_id": run_id,
            "variant": name,
            "pairs": len(run_pairs),
            "changed": sum(
                get_text(pair) != pair["generated_text"] for pair in run_pairs
            ),
            "bleu4": fmean(
                plain.bleu(get_text(pair), pair["true_text"]) for pair in run_pairs
            ),
            "error_rate": 100
            * fmean(plain.is_malformed(get_text(pair)) for pair in run_pairs),
        }
        for run_id, run_pairs in group_by_run(get_evaluation_pairs(tables)).items()
        for name, get_text in variants.items()
    ]
    assert_same_rows(evaluation.repair_effect(spark, tables.dir), expected)
