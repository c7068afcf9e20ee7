"""End-to-end CLI tests on a small catalogue, from JSON ingestion to request responses."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mirepoix.cli import main
from mirepoix.plans.recipe_store import build_load_report
from mirepoix.sources.store import Store
from tests.stopping import stopped_at_commit

# Six recipes whose expected pair counts and similarity scores were calculated by hand.
BREAD_INGREDIENTS = [
    "3 cups all-purpose flour",
    "1 cup sugar",
    "2 teaspoons cinnamon",
    "1/2 cup butter",
]
CATALOGUE = {
    "Spiced Milk": ["1 cup sugar", "1 teaspoon cinnamon", "1 cup milk"],
    "Sweet Toast": ["sugar", "cinnamon", "milk"],
    "Savory Spice": ["cinnamon", "salt"],
    "Cinnamon Bun Bread": BREAD_INGREDIENTS,
    "Cinnamon Swirl Bread": [*BREAD_INGREDIENTS, "1 teaspoon vanilla extract"],
    "Tomato Soup": ["4 tomatoes", "1 onion", "1 teaspoon salt"],
}


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


def write_catalogue(path, catalogue: dict) -> None:
    path.write_text(
        json.dumps(
            [
                {"id": title, "title": title, "ingredients": lines}
                for title, lines in catalogue.items()
            ]
        )
    )


def write_requests(path, *requests: dict) -> None:
    path.write_text(
        "\n".join(
            json.dumps({"query_id": query_id, **request})
            for query_id, request in enumerate(requests)
        )
    )


def upload(name: str, *ingredients: str) -> dict:
    return {
        "recipe": {
            "name": name,
            "ingredients": [
                {"name": item, "quantity": "1 cup"} for item in ingredients
            ],
        }
    }


def read_responses(output_dir) -> dict[int, dict]:
    bodies = [
        json.loads(line)
        for part_file in output_dir.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert all(
        json.loads(body.pop("line"))["query_id"] == body["query_id"]
        for body in bodies
        if "error_type" in body
    )
    return {body.pop("query_id"): body for body in bodies}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    write_catalogue(site_dir / "recipes.json", CATALOGUE)
    run_cli("ingest", site_dir / "recipes.json", site_dir / "store", "--strict")
    run_cli("index", site_dir / "store", site_dir / "index")
    return site_dir


def test_load_report_counts(spark, site):
    assert build_load_report(Store(spark, str(site / "store")).snapshot()).first() == (
        6,
        0,
        6,
        20,
        20,
        32,
        52,
    )


def test_single_lookup(site, capsys):
    run_cli("partners", site / "store", "1 teaspoon cinnamon", "--limit", 6)
    body = json.loads(capsys.readouterr().out)
    assert body["ingredient"] == "cinnamon"
    assert [tuple(partner.values()) for partner in body["cooccurrence"]] == [
        ("sugar", 4),
        ("all-purpose flour", 2),
        ("butter", 2),
        ("milk", 2),
        ("salt", 1),
        ("vanilla extract", 1),
    ]


def test_lookup_log_produces_answers_and_errors(site, tmp_path):
    lookups = [
        {"ingredient": "Tomatoes", "result_limit": 1},
        {"ingredient": "dragonfruit foam"},
        {"result_limit": 5},
    ]
    write_requests(tmp_path / "lookups.json", *lookups)
    run_cli("lookups", site / "store", tmp_path / "lookups.json", tmp_path)
    assert read_responses(tmp_path / "answers") == {
        0: {
            "ingredient": "tomato",
            "cooccurrence": [{"ingredient": "onion", "count": 1}],
        },
    }
    assert read_responses(tmp_path / "errors") == {
        1: {
            "error_type": "IngredientNotFoundError",
            "detail": "No co-occurrences found for ingredient: 'dragonfruit foam'",
        },
        2: {"error_type": "ValidationError", "detail": "Invalid field: ingredient"},
    }


def test_upload_log_produces_answers_and_errors(site, tmp_path):
    near_duplicate = upload(
        "Cinnamon Bun Bread", "all-purpose flour", "sugar", "cinnamon", "butter"
    )
    write_requests(
        tmp_path / "uploads.json",
        near_duplicate,
        upload("Cloud", "liquid nitrogen"),
        {"recipe": {"name": "Bare"}},
    )
    run_cli("duplicates", site / "index", tmp_path / "uploads.json", tmp_path)
    answers = read_responses(tmp_path / "answers")
    assert [tuple(match.values()) for match in answers[0]["duplicates"]] == [
        ("Cinnamon Bun Bread", 0.6464),
        ("Cinnamon Swirl Bread", 0.4673),
        ("Sweet Toast", 0.2015),
        ("Savory Spice", 0.1276),
        ("Spiced Milk", 0.1163),
    ]
    assert answers[1] == {"duplicates": []}
    assert read_responses(tmp_path / "errors") == {
        2: {
            "error_type": "ValidationError",
            "detail": "Field required: recipe.ingredients",
        },
    }


def test_comma_joined_index_reproduces_legacy_text_loss(spark, tmp_path):
    write_catalogue(tmp_path / "recipes.json", {"Sauce": ["butter, cold", "cream"]})
    run_cli("append", tmp_path / "recipes.json", tmp_path / "store")
    run_cli("index", tmp_path / "store", tmp_path / "index", "--comma-joined")
    postings = Store(spark, str(tmp_path / "index")).read("postings").collect()
    assert {row.token for row in postings} == {"sauce", "butter", "cold"}


def test_watch_uploads_processes_exactly_once_across_restarts(spark, site, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    uploads = [upload("Soup", "onion"), upload("Toast"), {}]
    for num_uploads, after_commit in ((1, True), (3, False)):
        write_requests(inbox / f"{num_uploads}.json", *uploads[:num_uploads])
        with stopped_at_commit(after_commit):
            run_cli("watch-uploads", site / "index", inbox, tmp_path / "out")
    run_cli("watch-uploads", site / "index", inbox, tmp_path / "out")
    snapshot = Store(spark, str(tmp_path / "out")).snapshot()
    assert sorted(snapshot.read("matches").select("query_id", "title").collect()) == [
        (0, "Tomato Soup"),
        (1, "Sweet Toast"),
    ]
    assert [row.query_id for row in snapshot.read("invalid_uploads").collect()] == [2]


def test_answer_command_applies_result_limits_to_lookups_and_uploads(site, tmp_path):
    write_requests(
        tmp_path / "lookups.json", {"ingredient": "onion", "result_limit": "1"}
    )
    write_requests(tmp_path / "uploads.json", upload("Cinnamon"))
    run_cli(
        "answer",
        site / "store",
        tmp_path / "lookups.json",
        tmp_path / "uploads.json",
        tmp_path,
        "--top-n",
        2,
    )
    assert read_responses(tmp_path / "lookup" / "answers")[0]["cooccurrence"] == [
        {"ingredient": "salt", "count": 1}
    ]
    assert len(read_responses(tmp_path / "upload" / "answers")[0]["duplicates"]) == 2


def test_legacy_migration_is_idempotent_and_produces_usable_store(
    spark, tmp_path, capsys
):
    legacy_tables = {
        "recipes": {
            "id": ["Stew"],
            "title": ["Old stew"],
            "name": ["stew"],
            "description": [""],
        },
        "recipe_ingredients": {
            "recipe_id": ["Stew"],
            "raw_text": ["a little salt"],
            "canonical_name": ["salt"],
        },
        "ingredient_cooccurrence": {
            "ingredient_a": ["salt"],
            "ingredient_b": ["rice"],
            "count": [2],
        },
        "ingredient_match": {
            "ingredient_a": ["salt"] * 2,
            "ingredient_b": ["rice", "oil"],
            "count": [9, 3],
        },
    }
    for name, columns in legacy_tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    for _ in range(2):
        run_cli("migrate", tmp_path)
    assert Store(spark, str(tmp_path)).version() == 1

    write_catalogue(tmp_path / "more.json", {"Stew": ["2 leeks"]})
    run_cli("append", tmp_path / "more.json", tmp_path)
    assert Store(spark, str(tmp_path)).read("recipes").select(
        "title", "copies", "line_count"
    ).first() == ("Old stew", 2, 2)
    capsys.readouterr()
    run_cli("partners", tmp_path, "salt")
    partners = json.loads(capsys.readouterr().out)["cooccurrence"]
    assert [tuple(partner.values()) for partner in partners] == [
        ("oil", 3),
        ("rice", 2),
        ("leek", 1),
    ]
