"""Reference SQL for the TF-IDF queries."""

from mirepoix.queries.inputs_sql import RECIPE_CTES, WEIGHT_CTES, build_with_clause

_WEIGHT_CTES = build_with_clause(RECIPE_CTES, WEIGHT_CTES)

BUILD_DOCUMENT_TEXT = _WEIGHT_CTES + "SELECT * FROM recipe_texts"
TOKENIZE_DOCUMENTS = (
    _WEIGHT_CTES + "SELECT *, len(tokens)::INT AS token_count FROM recipe_tokens"
)
TERM_FREQUENCY = _WEIGHT_CTES + "SELECT * FROM term_counts"
DOCUMENT_FREQUENCY = _WEIGHT_CTES + "SELECT token, df, n_docs FROM vocabulary"
SMOOTHED_IDF = _WEIGHT_CTES + "SELECT * FROM vocabulary"
IDF_LOOKUP = _WEIGHT_CTES + "SELECT query_id, token, df, idf FROM upload_terms"
TFIDF_WEIGHTS = _WEIGHT_CTES + "SELECT recipe_id, token, tfidf FROM postings"
VECTOR_NORMS = (
    _WEIGHT_CTES
    + "SELECT recipe_id, sqrt(sum(tfidf * tfidf)) AS norm FROM postings GROUP BY ALL"
)
BUILD_INVERTED_INDEX = _WEIGHT_CTES + "SELECT * FROM postings"
