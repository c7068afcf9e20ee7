"""Small input tables covering edge cases. All content, including the corrupt files, is synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.naive.flights import FIELDS

EDGE_CASE_LINES = [
    "",
    " ",
    ",",
    "2 cups",
    "a b",
    "-",
    "- salt -",
    "x - y salt",
    "butter, cold",
    "1,5 l milk,",
    "½ cup molasses",
    "1¼cups ﬂour",
    "ｓａｌｔ",
    "１２ ＣＵＰＳ Ｒｉｃｅ",
    "1 jalapeño",
    "ñg salt",
    "cupé",
    "x́cup",
    "\U00020000cup rice",
    "٣ eggs",
    "٣.٣/2 oz figs",
    "İ pinch",
    "соль 2г",
    "塩 少々",
    "🌿 basil",
    "Salt & Pepper to taste",
    "salt&amp;pepper",
    "to  taste",
    "extra(!)virgin oil",
    "extra-virgin-oil",
    "a (b (c) d) e",
    "nuts (unclosed",
    "two\nlines (x\ny) z",
    "tab\tand space",
    "1.5cups 100g 3_4",
    "1/2/3 1..2",
    "sun-dried tomatoes",
    "whole-wheat flour",
    "2 pinches salt",
    "pies toes axes bases sizes gas hummus glass -es oes ies",
    "asparagus couscous x-molasses",
    "2 cloves garlic",
    "garlic cloves",
    "garlic",
    "confectioners' sugar",
    'say "hi" \\ 100%s',
    "long " * 400 + "line",
    "long " * 400 + "lane",
]
DISHES = [
    ["flour", "sugar", "butter", "2 eggs", "milk", "vanilla", "cinnamon", "margarine"],
    ["1 onion", "garlic", "olive oil", "3 tomatoes", "basil", "pasta", "shallot"],
    ["rice", "soy sauce", "ginger", "tofu", "sesame oil", "garlic"],
]
START_TIME = datetime(2024, 3, 10, 1, 59, 59, 999_999)
HEADER = ";".join(FIELDS)


def _make_scraped_recipes(rng: random.Random) -> list[dict]:
    recipes = [
        (
            str(n),
            f"Dish {n % 17}",
            [*rng.sample(DISHES[n % 3], rng.randint(2, 6)), "salt"][: 7 - n % 5],
        )
        for n in range(90)
    ]
    recipes += [
        (f"odd-{n}", "Odd", EDGE_CASE_LINES[n : n + 3])
        for n in range(0, len(EDGE_CASE_LINES), 2)
    ]
    recipes += [
        (
            f"copy-{n}",
            "Sponsored" if n % 3 else "SPONSORED!",
            ["1 cup oats", "honey", "salt"],
        )
        for n in range(14)
    ]
    recipes += [
        (f"near-{n}", f"Bowl tag{n}", [f"grain{i} seed{i}" for i in range(6)])
        for n in range(9)
    ]
    recipes += [
        (f"chain-{n * 7 % 24}", "Chain", [f"link{i}" for i in range(n, n + 7)])
        for n in range(24)
    ]
    for n, typo in enumerate(
        [
            "paprika",
            "paprica",
            "paprcia",
            "papric",
            "parpic",
            "papri",
            "xpaprika",
            "pap rika",
        ]
    ):
        recipes += [
            (f"typo-{n}-{copy}", "Typo", [typo, "water"]) for copy in range(8 - n)
        ]
    recipes += [
        ("7", "Second copy", ["saffron", "salt"]),
        ("7", None, None),
        ("7 ", "Padded id", ["salt", "salt"]),
        ("", "", ["hermit"]),
        ("A", " ", []),
        ("a", "塩", None),
        ("same", "Twice", ["milk"]),
        ("same", "Twice", ["milk"]),
        (None, "No id", ["salt", "lost"]),
        ("null-line", "Rejected first", ["salt", None]),
        ("null-line", "Accepted second", ["rice"]),
        ("huge", "Everything", [f"spice{i}" for i in range(40)] + DISHES[0]),
    ]
    rows = [
        {
            "record_no": n * 5_000 - 20_000,
            "id": recipe_id,
            "name": rng.choice([None, "", "slug"]),
            "title": title,
            "description": rng.choice([None, "", 'line\nbreak, "quote" \\']),
            "ingredients": lines,
        }
        for n, (recipe_id, title, lines) in enumerate(recipes)
    ]
    return rng.sample(rows, len(rows))


def _make_recipe_files() -> list[dict]:
    elements = [
        {"id": "7", "title": "Known id", "ingredients": ["salt", "lemon", "2 cups"]},
        {
            "id": "new",
            "name": "new-slug",
            "title": None,
            "description": None,
            "ingredients": ["rice", "a, ] b"],
        },
        {
            "id": "new",
            "title": "Later copy",
            "ingredients": ["salt", "rice"],
            "steps": [{"x": [1, None]}],
        },
        {"id": "", "ingredients": []},
        {"id": "bare", "ID": 5, "Ingredients": None},
        *[
            None,
            3,
            "text",
            '{"id": "1"}',
            [],
            True,
            {},
            {"id": 7},
            {"id": None},
            {"Id": "x"},
        ],
        *[
            {"id": "bad", field: value}
            for field in ("name", "title", "description")
            for value in (None, 1, ["x"])
        ],
        *[
            {"id": "bad", "ingredients": value}
            for value in (None, "salt", '["salt"]', ["a", None], ["a", 1], [["a"]], {})
        ],
    ]
    contents = {
        "b.json": json.dumps(elements, indent=2).replace("\n", "\r\n"),
        "B.json": '[{"id": "new", "title": "Capitals sort first", "ingredients": ["\\u00bd cup milk", "tofu" ,\n],},]',
        "a b+%41.json": '[{"id": "new", "ingredients": ["x\\\\", "y\\", ]", "ginger",\t]} ,\r\n]',
        "_hidden.json": '[{"id": 1, "id": "last wins", "ingredients": ["salt", "basil"]}]',
        "dir/é:.gz": " [] ",
        "comma.json": "[,]",
        "commas.json": "[1,,]",
        "empty.json": "",
        "cut.json": '[{"id": "cut", "ingredients": ["salt"]}, {"id": "c',
        "object.json": '{"id": "top"}',
        "string.json": '"[1]"',
        "null.json": "null",
        "page.json": "<html></html>",
        "two.json": "[1],[2]",
        "tail.json": '[{"id": "tail"}]]',
        "loose.json": "[{'id': 'x'}, NaN]",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _make_lookups(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        "  ",
        "2 cups",
        "hermit",
        "1 tsp Cinnamon",
        "salt",
        "SALT",
        "100%s",
        "unheard of",
        "cinamon",
        "slat",
        "xx",
    ]
    texts += [
        "paprikas!",
        "apprika",
        "oliveoil",
        "rcie",
        "xsugarx",
        "long " * 400 + "lone",
    ]
    lookups = [(text, limit) for text in texts for limit in (None, 2)] + [
        ("salt", limit) for limit in (-1, 0, 1, 50, 51)
    ]
    rows = [
        {
            "query_id": n,
            "requested_at": START_TIME + timedelta(minutes=n * 7 % 150),
            "ingredient": text,
            "result_limit": limit,
        }
        for n, (text, limit) in enumerate(lookups)
    ]
    return rows + rng.choices(rows, k=25)


def _make_uploads(rng: random.Random) -> list[dict]:
    def make_recipe(
        name: str | None, *ingredients: str | None, quantity: str | None = "1 cup"
    ) -> dict:
        return {
            "name": name,
            "ingredients": [
                {"name": item, "quantity": quantity} for item in ingredients
            ],
        }

    recipes = [
        make_recipe(f"Dish {n}", *rng.sample(DISHES[n % 3], 1 + n % 5))
        for n in range(15)
    ]
    recipes += [make_recipe("Sponsored", "oats", "honey", "salt")] * 4 + [
        make_recipe("Zork", "quux", "blip")
    ] * 2
    recipes += [
        make_recipe(""),
        make_recipe("塩"),
        make_recipe("Hermit", "hermit"),
        make_recipe("", "2 cups"),
        make_recipe("x " * 30_000, "salt"),
    ]
    recipes += [
        make_recipe("Everything", *[f"spice{i}" for i in range(45)], *DISHES[0]),
        make_recipe("Salt", "salt", "salt", quantity=""),
    ]
    recipes += [
        None,
        make_recipe(None, "salt"),
        make_recipe("a", None),
        make_recipe("a", "salt", quantity=None),
    ]
    recipes += [
        {"name": "a", "ingredients": None},
        {"name": "a", "ingredients": [None]},
    ]
    rows = [
        {
            "query_id": n,
            "uploaded_at": START_TIME - timedelta(hours=n // 2),
            "recipe": r,
        }
        for n, r in enumerate(recipes)
    ]
    return rows + rng.choices(rows, k=20)


def _make_event(rng: random.Random) -> dict:
    event = {name: rng.choice(["", None, "x", " X"]) for name in FIELDS}
    for prefix in ("origin", "destination"):
        event[f"{prefix}_iata"], event[f"{prefix}_icao"] = rng.choice(
            [("AAA", "XAAA"), ("", "XBBB"), ("CC", "CC"), (None, "")]
        )
    return event | {
        "flight_id": rng.choice(
            [None, "", "hot", "hot", "hot ", *map(str, rng.sample(range(80), 6))]
        ),
        "event_date": rng.choice(
            [
                "2024-05-12",
                "2024-05-13",
                "2024-05-13",
                "2024/05/01",
                "2024-02-30",
                "",
                None,
            ]
        ),
        "event_time": rng.choice(["09:00:00", "10:00:00", None]),
        "equipment": rng.choice(["J1", "J2", "J3", "NEW", "j1", "J1 ", "", None]),
        "operator": rng.choice(["", 'Air "One", Ltd', "a;b", "back\\slash"]),
        "altitude": rng.choice([None, 0, -5, 38_000]),
        "latitude": rng.choice([None, -21.5]),
        "longitude": rng.choice([None, 8.0]),
    }


def event_line(event: dict) -> str:
    values = ["" if event.get(name) is None else str(event[name]) for name in FIELDS]
    return ";".join(f'"{value}"' if ";" in value else value for value in values)


def _make_event_files(rng: random.Random) -> list[dict]:
    bad_lines = [
        event_line({"flight_id": "bad", "altitude": value})
        for value in ("high", "1.0", " 1", 2**31)
    ]
    bad_lines += [
        event_line({"flight_id": "bad", "latitude": value})
        for value in ("1,5", "NaN", "1d", "1 ")
    ]
    bad_lines += ["", "too;few", event_line({}) + ";extra", HEADER, event_line({})]
    names = ["a.csv", "b.csv", "a.csv", "A.csv", "_c d.csv", "b.csv"]
    contents = [
        eol.join(
            [HEADER, *(event_line(_make_event(rng)) for _ in range(25)), *bad_lines]
        )
        for eol in ["\n", "\r\n"] * 3
    ]
    files = [
        ("empty.csv", ""),
        *zip(names, contents),
        ("header.csv", HEADER + "\r\n"),
        ("empty.csv", contents[0]),
    ]
    return [
        {"delivery_no": n * 3 - 4, "file_name": name, "content": content}
        for n, (name, content) in enumerate(files)
    ]


def make_aircraft_type(code: str, **overrides) -> dict:
    defaults = {
        "code_iata": "J",
        "full_name": f'Jet {code}, "Long"',
        "category": "jet",
        "average_speed_mph": 500.0,
    }
    return {
        "code_icao": code,
        **defaults,
        "volume": 10.1,
        "payload": 2000.7,
    } | overrides


def _make_aircraft_lines() -> list[dict]:
    records = [
        make_aircraft_type("J1", volume=1),
        make_aircraft_type("J1", volume=2.5e1, engines=2),
        make_aircraft_type("J1", volume="3"),
    ]
    records += [
        make_aircraft_type("J2"),
        make_aircraft_type("NEW", full_name=" two\r\nlines\n", category=""),
        make_aircraft_type(""),
    ]
    records += [
        make_aircraft_type("J3", payload=None),
        make_aircraft_type("J3", code_iata=3),
        make_aircraft_type("J3", volume=True),
    ]
    lines = [
        *map(json.dumps, records),
        "",
        "# page 2",
        '{"code_icao": "J3"',
        json.dumps(make_aircraft_type("J3")) + " x",
    ]
    return [
        {"line_no": n, "json_text": text}
        for n, text in reversed(list(enumerate([*lines, f"[{lines[0]}]"])))
    ]


def odd_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    names = [None, "", "salt", " salt", "Salt", "sugar", "flour", "rice"]
    airport_codes = [None, "", "AAA", "XAAA", "XBBB", "CC", "aaa"]
    dates = [
        None,
        None,
        "",
        "2024-05-13",
        "2024-02-30",
        "2024/05/01",
        "2024-5-13",
        "2024-05-13\n",
    ]
    words = [f"w{n}" for n in range(400)]
    documents = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 401)], k=size))
        for size in [3, 40, 300, 900] * 8
    ]
    documents += [
        None,
        "",
        "塩",
        *[documents[1]] * 8,
        documents[2] + " extra",
        documents[2][:900].upper(),
    ]
    rows_by_table = {
        "raw_recipes": _make_scraped_recipes(rng),
        "recipe_files": _make_recipe_files(),
        "ingredient_lookups": _make_lookups(rng),
        "recipe_uploads": _make_uploads(rng),
        "duplicate_reviews": [
            {
                "review_id": n,
                "query_id": rng.randrange(36),
                "recipe_id": rng.choice(
                    ["0", "1", "2", "7 ", "a", "copy-1", "huge", "gone"]
                ),
                "is_duplicate": rng.choice([True, False, False, None]),
            }
            for n in range(150)
        ],
        "legacy_lines": [
            {
                "recipe_id": str(rng.randrange(25)),
                "raw_text": rng.choice(EDGE_CASE_LINES + DISHES[0]),
                "canonical_name": rng.choice(names),
            }
            for _ in range(90)
        ],
        "ingredient_match": [
            {
                "ingredient_a": rng.choice(names),
                "ingredient_b": rng.choice(names),
                "pair_count": rng.choice([None, *range(9)]),
            }
            for _ in range(70)
        ],
        "flight_events": [
            _make_event(rng) | {"source_file": f"2024-05-{rng.choice([12, 13])}.csv"}
            for _ in range(300)
        ],
        "event_files": _make_event_files(rng),
        "aircraft_types": [
            make_aircraft_type("J1"),
            make_aircraft_type("J2", average_speed_mph=1.0),
            make_aircraft_type(
                "J3", full_name=None, category="unknown_aircraft", volume=None
            ),
            make_aircraft_type(""),
        ],
        "aircraft_lines": _make_aircraft_lines(),
        "capacity_requests": [
            {
                "request_id": n,
                "origin": rng.choice(airport_codes),
                "destination": rng.choice(airport_codes),
                "flight_date": rng.choice(dates),
            }
            for n in range(120)
        ],
        "documents": [
            {"doc_id": 100 - 7 * n, "text": text} for n, text in enumerate(documents)
        ],
        "part": [
            {"p_partkey": n, "p_name": name}
            for n, name in enumerate([*names, "  ", "\tÉ", *words[:14]])
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(20),
                "l_partkey": rng.choice([None, *range(26)]),
            }
            for _ in range(200)
        ],
    }
    tables = {name: pa.Table.from_pylist(rows) for name, rows in rows_by_table.items()}
    lookups = tables["ingredient_lookups"]
    return tables | {
        "ingredient_lookups": lookups.set_column(
            3, "result_limit", lookups["result_limit"].cast("int32")
        )
    }


def write_edge_case_tables(output_dir: Path, max_rows: int | None = None) -> None:
    """Write each table as Parquet, optionally limited to its first ``max_rows`` rows."""
    for name, table in odd_tables().items():
        pq.write_table(table.slice(0, max_rows), output_dir / f"{name}.parquet")
