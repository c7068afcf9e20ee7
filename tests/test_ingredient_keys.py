"""Tests for ingredient key normalization, using examples and a reference implementation on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mirepoix.functions.ingredients import Vocabulary, apply_aliases, ingredient_key
from mirepoix.functions.text import tokens
from tests.naive import basics

# Raw ingredient lines mapped to their expected normalized keys.
EXAMPLES = {
    "1 1/2 cups warm water": "water",
    "1 tablespoon ground cloves": "clov",
    "3/4 cup unsalted butter, softened": "unsalted butter",
    "1 (12.5 ounce) can cherry pie filling": "cherry pie filling",
    "1 cup raspberries": "raspberry",
    "3 sprigs fresh rosemary": "sprig rosemary",
    "1 cup butter, chilled and diced": "butter chilled and",
    "3 eggs": "egg",
    "3 bananas, cut into 1/2 inch slices": "banana cut into inch slic",
    "1 tablespoon confectioners' sugar": "confectioner sugar",
    "2 cloves garlic, minced": "clov garlic",
    "Salt & Pepper to taste": "salt and pepper",
    "½ cup molasses": "molasses",
    "100g flour": "100g flour",
    "ｓａｌｔ": "salt",
    "1 jalapeño": "jalape",
    "sun-dried tomatoes": "sun- tomato",
    "whole-wheat flour": "wheat flour",
    "2 pinches salt": "pinch salt",
    "3 cheeses": "cheese",
    "2 cups": None,
    "a b": None,
    None: None,
}
FRAGMENTS = "cup s es ies oes us z to taste extra virgin whole molasses g l 1 25 ½ ٣ ² é ＬＢ İ ß 塩 \U0001d400".split()
FRAGMENTS += [*"    --./()&,_\n\t ́\U00020000"]


def apply(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_normalizes_example_lines(spark):
    assert dict(zip(EXAMPLES, apply(spark, ingredient_key, EXAMPLES))) == EXAMPLES


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rng=st.randoms(use_true_random=True))
def test_matches_reference_on_generated_text(spark, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)]
    assert dict(zip(texts, apply(spark, ingredient_key, texts))) == {
        text: basics.key(text) for text in texts
    }
    assert apply(spark, tokens, texts) == [basics.tokens(text) for text in texts]


def test_supports_custom_vocabulary(spark):
    german_vocab = Vocabulary(
        counted_units=(),
        plain_units=("el", "tl"),
        descriptors=("frisch",),
        invariant_words=("reis",),
    )
    assert apply(
        spark,
        lambda text: ingredient_key(text, german_vocab),
        ["2 EL Reis, frisch", "1 cup"],
    ) == ["reis", "cup"]


def test_supports_empty_vocabulary(spark):
    empty_vocab = Vocabulary((), (), (), ())
    assert apply(
        spark, lambda text: ingredient_key(text, empty_vocab), ["2 cups fresh molasses"]
    ) == ["cup fresh molasse"]


def test_aliases_match_whole_keys_and_do_not_chain(spark):
    aliases = {"scallion": "spring onion", "spring onion": "onion"}
    keys = apply(
        spark,
        lambda text: apply_aliases(ingredient_key(text), aliases),
        ["3 scallions", "scallion oil", "2 g"],
    )
    assert keys == ["spring onion", "scallion oil", None]
