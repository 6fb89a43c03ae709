"""DuckDB reference queries used by the tests, covering the ``queries`` results that plain SQL can express."""

_WORDS_CTE = r"""split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _windows_cte(size: int) -> str:
    return f"""windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {size})"""


REPEATED_SPAN_REMOVAL = f"""WITH {_WORDS_CTE}, {_windows_cte(20)},
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

# The full-text metrics from ``line_quality_verdicts``.
TEXT_QUALITY_FIGURES = rf"""WITH {_WORDS_CTE}, {_windows_cte(5)},
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) AS place FROM repeated),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    (SELECT count(*) - count(DISTINCT line) FROM lines
        WHERE lines.doc_id = split.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)"""

# The shard and slot assignments from ``balanced_shards``.
SHARD_PLACES = """
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()))::INT AS shard
    FROM (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents))"""
