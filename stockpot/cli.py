"""Run recipe jobs on Spark from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from pyspark.errors import AnalysisException

from stockpot.functions.cards import render_prediction_card
from stockpot.functions.nutrition import MACRO_WEIGHTS
from stockpot.jobs import discover_jobs
from stockpot.plans import classification, ingestion, meals, pantry, similarity, timing
from stockpot.retention import GRACE_PERIOD, find_expired_paths
from stockpot.session import build_session
from stockpot.sources import folders
from stockpot.sources.recipe_csv import read_recipe_csv
from stockpot.sources.reports import find_request_report
from stockpot.sources.tables import SCHEMAS, Tables
from stockpot.storage import Store

# Maps each request kind to the job that handles it and the dataset name that job saves its reports under.
_REPORT_WRITERS = {
    "pantry": (pantry.write_pantry_reports, pantry.REPORTS),
    "similar_list": (similarity.write_similarity_reports, similarity.REPORTS),
    "similar_title": (similarity.write_similarity_reports, similarity.REPORTS),
    "time": (timing.answer_time_requests, timing.REPORTS),
    "meal": (meals.plan_meals, meals.REPORTS_NAME),
}
_SCALAR_TYPES = (int, float, Fraction, str)
_OPTIONAL_ARGUMENT_PARSERS = {"model_dir": str, "load_writer": pkgutil.resolve_name}


def _list(_options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict:
    """Parse ``name=value`` settings into job keyword arguments, including overrides for its decoding preset."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    preset_defaults = asdict(defaults["preset"]) if "preset" in defaults else {}
    parsers = {
        name: type(value)
        for name, value in (defaults | preset_defaults).items()
        if type(value) in _SCALAR_TYPES
    }
    parsers |= {
        name: parse
        for name, parse in _OPTIONAL_ARGUMENT_PARSERS.items()
        if name in defaults
    }
    job_kwargs = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} takes no {name}; its settings are: {', '.join(parsers) or 'none'}"
            )
        job_kwargs[name] = parsers[name](value)
    if preset_overrides := {
        name: job_kwargs.pop(name) for name in preset_defaults if name in job_kwargs
    }:
        job_kwargs["preset"] = replace(defaults["preset"], **preset_overrides)
    return job_kwargs


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = _parse_job_arguments(
        job, options.set + ([f"model_dir={options.model}"] if options.model else [])
    )
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output
    spark = build_session(options.master)
    result_df = job(spark, options.data, **job_kwargs)
    if options.output:
        store = Store(spark, options.output)
        result_df = store.save(options.job, result_df)
        print(f"Saved the result to {store.latest(options.job)}")
    result_df.show(options.rows, truncate=40)


def _import(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    readers = {
        "recipes": lambda path: read_recipe_csv(spark, path, options.lenient),
        "image_files": lambda path: folders.read_image_folder(spark, path),
        "recipe_files": lambda path: folders.read_input_files(spark, path, "file"),
    }
    for table, read in readers.items():
        if source := getattr(options, table):
            target = Tables(spark, options.data).path(table)
            read(source).write.parquet(target)
            print(f"Wrote {target}")
    if options.image_archives:
        members_df = ingestion.import_archive_folder(
            spark, options.image_archives, options.data
        )
        print(f"Imported {members_df.count()} files from the archives")


def _import_corpus(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    matched_df = ingestion.import_corpus(
        spark, options.recipes, options.pictures, options.data, options.lenient
    )
    saved_df = Store(spark, options.data).save("corpus", matched_df)
    num_records, num_with_image = saved_df.selectExpr(
        "count(*)", "count(member)"
    ).first()
    print(f"Imported {num_records} records, {num_with_image} of them with a picture")


def _expired(options: argparse.Namespace) -> None:
    grace_period = timedelta(hours=options.grace_hours)
    expired_df = find_expired_paths(
        build_session(options.master), options.folder, options.keep, grace_period
    )
    for row in expired_df.orderBy("path").toLocalIterator():
        print(*row, sep="\t")


def _predict(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    store = Store(spark)
    images_df = folders.read_images(spark, options.pictures)
    job = classification.predict_recipes
    predictions_df = job(
        spark,
        options.data,
        store.folder,
        options.model,
        images_df,
        **_parse_job_arguments(job, options.set),
    )
    for row in (
        predictions_df.withColumn("card", render_prediction_card())
        .orderBy("path", "place")
        .toLocalIterator()
    ):
        print(
            f"{row.path}\n{row.card}\n"
            if row.place == 1
            else f"Or else: {row.title} ({row.confidence:.2f})\n"
        )
    for row in (
        store.load(classification.UNREADABLE_FILES).orderBy("path").toLocalIterator()
    ):
        print(f"Unreadable: {row.path}", file=sys.stderr)


def _ask(options: argparse.Namespace) -> None:
    request = {"request_id": 1, "requested_at": datetime.now(UTC), "kind": options.kind}
    if options.kind == "meal":
        if len(options.values) != len(MACRO_WEIGHTS):
            raise ValueError(
                f"A meal request needs these targets: {', '.join(MACRO_WEIGHTS)}"
            )
        request |= dict(zip(MACRO_WEIGHTS, map(int, options.values)))
    else:
        request |= {"entries": options.values, "title_term": " ".join(options.values)}
    spark = build_session(options.master)
    store, (job, reports_name) = Store(spark), _REPORT_WRITERS[options.kind]
    requests_df = store.save(
        "request", spark.createDataFrame([request], SCHEMAS["cook_requests"])
    )
    job(
        spark,
        options.data,
        store.folder,
        requests_df,
        **_parse_job_arguments(job, options.set),
    )
    report = find_request_report(store, reports_name, request["request_id"])
    if report is None:
        available_items = pantry.build_item_catalog(Tables(spark, options.data)).listed
        raise ValueError(
            f"Name four different ingredients out of: {', '.join(available_items)}"
        )
    print(report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockpot", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs").set_defaults(act=_list)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data",
            default=".",
            help="folder of the input tables (default: the current folder)",
        )
        subparser.add_argument(
            "--master",
            help="Spark master, unless spark-submit or the Spark defaults set it",
        )
        subparser.set_defaults(act=handler)
        return subparser

    run_parser = add_command("run", _run, "run a job and show the start of its result")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--output",
        help="folder for the result and whatever else the job writes; reuse it to resume",
    )
    run_parser.add_argument("--model", help="output folder of a training job")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )

    import_parser = add_command(
        "import",
        _import,
        "create input tables from files; existing tables are never replaced",
    )
    import_parser.add_argument(
        "--recipes", help="CSV file, or folder of CSV files that share a header"
    )
    import_parser.add_argument(
        "--lenient",
        action="store_true",
        help="read the recipes as Latin-1 and skip bad records",
    )
    import_parser.add_argument(
        "--image-files", help="folder tree of pictures, or a ZIP or TAR archive of one"
    )
    import_parser.add_argument("--recipe-files", help="folder of delivered CSV files")
    import_parser.add_argument(
        "--image-archives", help="folder of delivered ZIP and TAR archives"
    )

    corpus_parser = add_command(
        "import-corpus",
        _import_corpus,
        "store a CSV file and its pictures as delivered, and match them",
    )
    corpus_parser.add_argument("recipes", help="CSV file of any size")
    corpus_parser.add_argument(
        "pictures", help="ZIP or TAR archive, or folder, of any size"
    )
    corpus_parser.add_argument(
        "--lenient",
        action="store_true",
        help="read the recipes as Latin-1 and skip bad records",
    )

    expired_parser = add_command(
        "expired",
        _expired,
        "list what an output folder no longer needs, with the reason and the bytes",
    )
    expired_parser.add_argument("folder", help="output folder of one or more jobs")
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="complete versions to keep of each result"
    )
    expired_parser.add_argument(
        "--grace-hours",
        type=float,
        default=GRACE_PERIOD / timedelta(hours=1),
        help="spare what is younger",
    )

    predict_parser = add_command(
        "predict", _predict, "name the dish in each picture and print its recipe"
    )
    predict_parser.add_argument("pictures", nargs="+", help="picture files or folders")
    predict_parser.add_argument(
        "--model",
        help="output folder of train_title_classifier (default: the model in the tables)",
    )

    ask_parser = add_command("ask", _ask, "answer one request and print its report")
    ask_parser.add_argument("kind", choices=_REPORT_WRITERS)
    ask_parser.add_argument(
        "values",
        nargs="+",
        help="ingredients, a piece of a title, or calories, protein, carbs and fat",
    )
    for job_parser in (run_parser, predict_parser, ask_parser):
        help_text = "an argument of the job, such as top_n=5, attempts=100, sample_share=1/2, epochs=3 or prompt=TITLE:"
        job_parser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE", help=help_text
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stockpot").setLevel(logging.INFO)
    try:
        options.act(options)
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as exc:
        print(f"stockpot: {exc}", file=sys.stderr)
        return 1
    return 0
