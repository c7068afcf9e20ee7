"""Reference SQL for the final output of the streaming jobs. Most reuse the equivalent batch query."""

from mirepoix.queries import flights_sql, lookups_sql, pairings_sql, uploads_sql

STREAM_COOCCURRENCE_COUNTS = pairings_sql.COOCCURRENCE_COUNTS
STREAM_UPLOAD_DUPLICATES = uploads_sql.FIND_DUPLICATES
STREAM_INGREDIENT_LOOKUPS = lookups_sql.TOP_PARTNERS
STREAM_ROUTE_CAPACITY = flights_sql.ROUTE_CAPACITY_ALL

STREAM_LOOKUP_DEMAND = lookups_sql.LOOKUP_CTES + """
SELECT date_trunc('hour', requested_at) AS hour_start, ingredient, count(*) AS lookup_count,
    ingredient IN (SELECT ingredient FROM partners) AS answerable
FROM asked GROUP BY hour_start, ingredient"""
