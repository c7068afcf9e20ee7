"""Labelled training samples for an unlabelled corpus: corpus words, synthetic identifiers and random keys."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    initcap,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    repeat,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    xxhash64,
)
from tokenizers import Tokenizer

from mirepoix.llm.frames import text_or_empty
from mirepoix.llm.secret_scan.scanning import MIN_LENGTH, RUN_BYTE_MASK, find_long_runs
from mirepoix.llm.words import rebatch_by_text_size

# Common key alphabets, by style.
KEY_ALPHABETS = {
    "hexadecimal": (digits + "abcdef",),
    "hexadecimal capitals": (digits + "ABCDEF",),
    "small letters and digits": (ascii_lowercase + digits,),
    "capitals and digits": (ascii_uppercase + digits, ascii_uppercase + "234567"),
    "small letters": (ascii_lowercase,),
    "both cases": (
        ascii_letters,
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_letters + digits + "-_",
    ),
}
_KEY_LENGTHS = range(16, 49)


def load_vocabulary_words(tokenizer_path: str) -> list[str]:
    """Load the whole lowercase words from a byte-level tokenizer vocabulary, most frequent first."""
    vocab = Tokenizer.from_file(tokenizer_path).get_vocab()
    return [
        token[1:]
        for token in sorted(vocab, key=vocab.get)
        if re.fullmatch("Ġ[a-z]{2,}", token)
    ]


def _random_int(limit: Column | int, *salt: Column | str) -> Column:
    """Return a deterministic pseudorandom integer below ``limit``, hashed from the sample's ``id`` and ``salt``."""
    return pmod(xxhash64("id", *map(lit, salt)), lit(limit)).cast("int")


def _random_choice(choices: Sequence[Column | str], *salt: Column | str) -> Column:
    return array(*map(lit, choices))[_random_int(len(choices), *salt)]


def _expand_styles(
    df: DataFrame, styles: Mapping[str, Column], is_random: bool
) -> DataFrame:
    samples = (
        struct(text.alias("text"), lit(style).alias("style"))
        for style, text in styles.items()
    )
    return df.select(inline(array(*samples)), lit(is_random).alias("is_random"))


def generate_random_keys(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate ``count`` uniformly random strings for each style in ``KEY_ALPHABETS``."""

    def build_key(style: str) -> Column:
        alphabet = _random_choice(KEY_ALPHABETS[style], style)
        positions = sequence(
            lit(1), _KEY_LENGTHS.start + _random_int(len(_KEY_LENGTHS), style, "length")
        )
        chars = transform(
            positions,
            lambda pos: substring(
                alphabet, _random_int(length(alphabet), style, pos) + 1, 1
            ),
        )
        return array_join(chars, "")

    return _expand_styles(
        spark.range(seed << 32, (seed << 32) + count),
        {style: build_key(style) for style in KEY_ALPHABETS},
        True,
    )


def generate_identifiers(
    spark: SparkSession, words: Sequence[str], count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` identifiers per style, each from two to five ``words``, abbreviations or numbers.

    One style consists of placeholders for masked keys, such as ``XXXX-XXXX``.
    """
    word_array = split(lit(" ".join(words)), " ")

    def build_part(index: Column) -> Column:
        # Take the minimum of two draws to favour more frequent words.
        word = word_array[
            least(
                _random_int(len(words), "word", index),
                _random_int(len(words), "other word", index),
            )
        ]
        number = _random_int(
            _random_choice([10, 100, 3000], "magnitude", index), "number", index
        ).cast("string")
        return _random_choice(
            [word] * 7 + [left(word, lit(3)), concat(word, number), number],
            "form",
            index,
        )

    def capitalize_part(part: Column, index: Column) -> Column:
        return _random_choice(
            [initcap(part)] * 7 + [upper(left(part, lit(4)))], "hump", index
        )

    def prepend_separator(part: Column, index: Column) -> Column:
        return concat(_random_choice(["_", "-", "/", ""], "mark", index), part)

    def build_numeric_part(_: Column, index: Column) -> Column:
        number = _random_int(
            _random_choice([100, 10**4, 10**8], "width", index), "figure", index
        ).cast("string")
        return concat(number, _random_choice(["", "-", "/"], "separator"))

    parts = transform(sequence(lit(0), 1 + _random_int(4, "parts")), build_part)
    mask = repeat(
        _random_choice(ascii_letters + digits, "mask"),
        4 + _random_int(12, "mask length"),
    )
    pascal_case = array_join(transform("parts", capitalize_part), "")
    styles = {
        "camel case": _random_choice(
            [pascal_case, overlay(pascal_case, lower(left(pascal_case, lit(1))), 1)],
            "opening",
        ),
        "lower case": array_join(transform("parts", prepend_separator), ""),
        "constant": upper(array_join("parts", "_")),
        "number": array_join(transform("parts", build_numeric_part), ""),
        "placeholder": repeat(
            concat(mask, _random_choice(["", "", "-", "_"], "mask separator")),
            size("parts"),
        ),
    }
    return _expand_styles(
        spark.range(seed << 32, (seed << 32) + count).withColumn("parts", parts),
        styles,
        False,
    )


def _extract_long_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        runs = (
            find_long_runs(batch["text"], RUN_BYTE_MASK, MIN_LENGTH)
            .to_arrow()
            .unique()
            .cast(pa.string())
        )
        yield pa.record_batch(
            {"word": runs.filter(pc.match_substring_regex(runs, "^[A-Z]?[a-z]+$"))}
        )


def extract_corpus_words(docs: DataFrame) -> DataFrame:
    """Return the distinct plain words that are long enough to score, in both original case and uppercase."""
    words = (
        docs.select(text_or_empty())
        .mapInArrow(_extract_long_words, "word string")
        .distinct()
    )
    return _expand_styles(
        words, {"prose": col("word"), "prose in capitals": upper("word")}, False
    )


def build_labelled_samples(
    docs: DataFrame, words: Sequence[str], count: int = 20_000, seed: int = 0
) -> DataFrame:
    """Build ``text``, ``style`` and ``is_random`` rows from corpus words plus ``count`` samples per synthetic style."""
    spark = docs.sparkSession
    return (
        extract_corpus_words(docs)
        .union(generate_identifiers(spark, words, count, seed))
        .union(generate_random_keys(spark, count, seed))
    )
