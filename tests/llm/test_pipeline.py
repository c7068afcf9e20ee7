"""End-to-end tests that each corpus pipeline stage transforms the output of the previous stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from mirepoix.llm.tokens import resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    apply_random_edits,
    with_conflicting_columns,
    split_words,
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
WORDS = {
    "en": "a text whose id is missing another too one row twice over with seven words this different the other so "
    "write to example".split(),
    "de": "die kinder gingen durch alte stadt und dachten an nichts als das schöne wetter heute morgen".split(),
    "fr": "les enfants marchaient dans vieille ville ne pensaient qu'au beau temps avec leurs amis".split(),
}


def run_pipeline(spark, data_dir, rows):
    table = with_conflicting_columns(pa.Table.from_pylist(rows, SCHEMA))
    pq.write_table(table, data_dir / "documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == table.column_names for df in stage_dfs)
    return *(df.collect() for df in stage_dfs), pieces_df.collect()


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(6)
    languages = {doc_id: rng.choice(list(WORDS)) for doc_id in range(40)}
    lengths = dict.fromkeys(languages, 400) | {7: 30_000}
    clean_docs = [
        (doc_id, " ".join(rng.choices(WORDS[lang], k=lengths[doc_id])))
        for doc_id, lang in languages.items()
    ]
    text_prefix = "one text with seven words is missing the other row, so write to "
    # The email address and junk text are synthetic.
    dirty_docs = [
        (50, clean_docs[0][1]),
        (51, " ".join(apply_random_edits(rng, clean_docs[1][1].split(), 3))),
        (52, f"{text_prefix}jo@example.org"),
        (53, "1 2 3"),
        (54, "Дети шли по старому городу и думали только о погоде."),
        (55, "xkcd qwrtz zzkjh vvbnm pqxz"),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": languages.get(doc_id) if rng.random() < 0.8 else None,
            "source": rng.choice(["a", "b", None]) if doc_id != 7 else "a",
            "n_chars": len(text or ""),
        }
        for doc_id, text in clean_docs + dirty_docs + EDGE_CASE_DOCS
    ]
    filtered, deduplicated, redacted, mixed, pieces = run_pipeline(
        spark, tmp_path, rows
    )

    def count_ids(stage_rows):
        return Counter(row["doc_id"] for row in stage_rows)

    assert count_ids(rows) - count_ids(filtered) == Counter(
        [53, 54, 55, 9001, 9002, 9003, -9006, 2**62]
    )
    assert all(
        row.lang == languages.get(row.doc_id, row.lang) is not None for row in filtered
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([50, 51, 9004])
    assert [(row.text, row.n_chars) for row in set(redacted) - set(deduplicated)] == [
        (f"{text_prefix}[EMAIL]", len(text_prefix) + 7)
    ]
    assert count_ids(redacted) == count_ids(deduplicated)

    total_words = sum(len(split_words(row.text)) for row in redacted)
    words_by_source = Counter()
    for row in mixed:
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == {
        "a": round(total_words * 5 / 8),
        "b": round(total_words * 2 / 8),
        None: round(total_words / 8),
    }

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    token_counts = [
        (row.doc_id, len(tokenizer.encode(row.text, add_special_tokens=False)) + 1)
        for row in mixed
    ]
    assert sort_rows(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ) == sort_rows(token_counts)
    assert sum(len(piece.ids) for piece in pieces) == 4 * sum(
        count for _, count in token_counts
    )


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == ([],) * 5
