"""The jobs as commands, for ``spark-submit`` or ``python -m mirepoix``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from mirepoix.operators.lookups import answer_lookups
from mirepoix.plans import (
    capacity_store,
    index_store,
    migrations,
    recipe_store,
    responses,
)
from mirepoix.session import build_session
from mirepoix.similarity.duplicates import TOP_MATCHES
from mirepoix.sources.lines import read_lines
from mirepoix.sources.recipe_json import list_recipe_files
from mirepoix.sources.requests import (
    LOOKUP_SCHEMA,
    parse_uploads,
    read_lookups,
    read_uploads,
)
from mirepoix.sources.store import Store
from mirepoix.streaming.requests import check_uploads
from mirepoix.streaming.sink import AVAILABLE_NOW
from mirepoix.streaming.sources import Inbox


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of recipe JSON files into a store, in place of what it held."""
    recipe_store.ingest_recipes(
        spark, args.folder, args.store, args.strict, allow_empty=args.allow_empty
    ).show()


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder of recipe JSON files to a store."""
    store = Store(spark, args.store)
    recipe_store.append_files(store, list_recipe_files(spark, args.folder), args.strict)
    recipe_store.build_load_report(store.snapshot()).show()


def partners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print what one ingredient is most often used with."""
    lookup = spark.createDataFrame(
        [(0, None, args.ingredient, args.limit)], LOOKUP_SCHEMA
    )
    response = answer_lookups(lookup, Store(spark, args.store).read(recipe_store.PAIRS))
    print(response.drop("query_id").toJSON().first())


def lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a JSON Lines log of ingredient lookups."""
    pairs = Store(spark, args.store).read(recipe_store.PAIRS)
    responses.write_lookup_responses(
        read_lookups(spark, args.requests), pairs, args.output
    )


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the duplicate-search index of a recipe store."""
    recipes = Store(spark, args.store).snapshot()
    built = index_store.index_recipe_store(recipes, args.comma_joined)
    index_store.write_index(Store(spark, args.index), built, built_from=recipes)


def reindex(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the index within a recipe store up to date with its tables, and print where it is."""
    print(index_store.reindex_store(spark, args.store).root)


def update_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder of recipe JSON files to an index."""
    index_store.update_index(
        Store(spark, args.index), list_recipe_files(spark, args.folder)
    )


def duplicates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a JSON Lines log of uploads against an index."""
    stored = index_store.read_index(Store(spark, args.index).snapshot())
    responses.write_duplicate_responses(
        read_uploads(spark, args.requests), stored, args.output, args.top_n
    )


def watch_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the uploads that have landed in a folder since the last run, or keep doing so."""
    stored = index_store.read_index(Store(spark, args.index).snapshot())
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    inbox = Inbox(spark, args.folder, f"{args.output}/inbox")
    uploads = parse_uploads(read_lines(inbox.files()))
    inbox.follow(
        check_uploads(uploads, stored, Store(spark, args.output), args.top_n, trigger)
    )


def answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a log of lookups and a log of uploads straight from a recipe store."""
    responses.process_request_logs(
        spark, args.lookups, args.uploads, args.store, args.output, args.top_n
    )


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring an older store, or a folder with its tables as Parquet, to the current layout."""
    migrations.migrate_store(spark, args.store)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of a store that its latest version no longer uses."""
    for folder in Store(spark, args.store).superseded_parts():
        print(folder)


def capacity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load flight events and aircraft, export capacity as CSV and print where it is."""
    print(capacity_store.export_capacity(spark, args.events, args.aircraft, args.store))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mirepoix", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in positional:
            added.add_argument(name)
        return added

    replacing = command(ingest, "folder", "store")
    replacing.add_argument(
        "--allow-empty",
        action="store_true",
        help="replace the store even if no recipe is usable",
    )
    for loading in (replacing, command(append, "folder", "store")):
        loading.add_argument(
            "--strict", action="store_true", help="fail on any rejected input"
        )
    command(partners, "store", "ingredient").add_argument(
        "--limit", type=int, help="1 to 50; 10 by default"
    )
    command(lookups, "store", "requests", "output")
    command(index, "store", "index").add_argument(
        "--comma-joined", action="store_true", help="cut lines as the older store did"
    )
    command(reindex, "store")
    command(update_index, "folder", "index")
    watching = command(watch_uploads, "index", "folder", "output")
    watching.add_argument("--every", help="keep running, such as '1 minute'")
    answering = command(answer, "store", "lookups", "uploads", "output")
    for searching in (
        command(duplicates, "index", "requests", "output"),
        watching,
        answering,
    ):
        searching.add_argument(
            "--top-n",
            type=int,
            default=TOP_MATCHES,
            help="matches per upload; 5 by default",
        )
    command(migrate, "store")
    command(superseded, "store")
    command(capacity, "events", "aircraft", "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(build_session(), args)
