"""Brute-force DuckDB reference SQL that defines the expected results of some corpus queries in tests."""

_WORDS = r"""
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, word, lag(word) OVER in_order AS previous, lag(word, 2) OVER in_order AS earlier, place, n_words
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)"""

NEAR_DUPLICATES = f"""WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', previous, word) AS shingle FROM words WHERE place > 1 OR n_words = 1
), sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def _leave_one_out_count_sql(*columns: str) -> str:
    partition_keys = ", ".join(columns)
    return f"count(*) OVER (PARTITION BY {partition_keys}) - count(*) OVER (PARTITION BY {partition_keys}, doc_id)"


LANGUAGE_MODEL_SCORES = f"""WITH {_WORDS},
counted AS (
    SELECT doc_id, place, count(*) OVER () - n_words AS total, {_leave_one_out_count_sql("word")} AS singles,
        CASE WHEN place > 1 THEN {_leave_one_out_count_sql("previous", "word")} END AS pairs,
        CASE WHEN place > 2 THEN {_leave_one_out_count_sql("earlier", "previous", "word")} END AS triples
    FROM words
), scored AS (
    SELECT doc_id, singles,
        least(place - 1, 2) - CASE WHEN triples > 0 THEN 2 WHEN pairs > 0 THEN 1 ELSE 0 END AS backoffs,
        CASE WHEN triples > 0 THEN triples / lag(pairs) OVER in_order
            WHEN pairs > 0 THEN pairs / lag(singles) OVER in_order ELSE greatest(singles, 1) / (total + 1) END AS ratio
    FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (singles = 0) AS n_unknown, coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log_score,
    pow(10, -log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
