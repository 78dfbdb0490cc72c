"""Reference SQL implementations of operators, in the DuckDB dialect over a ``documents`` view.

They favour readability over scalability and are used to validate results.
"""

# The metrics of ``quality.evaluate_quality`` that do not require a model.
TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place], words[place + 1], words[place + 2]) AS uses
    FROM texts, unnest(range(1, len(words) - 1)) AS places(place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM windows, unnest([0, 1, 2]) AS steps(step) WHERE uses > 1 GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM texts, unnest(string_split(text, chr(10))) AS split(line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

# ``line_dedup.remove_duplicate_units`` for whole lines only. Assumes that normalisation just lowercases the text and
# collapses whitespace.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS split FROM documents)
), located AS (
    SELECT *, trim(regexp_replace(lower(line), '\s+', ' ', 'g')) AS normal,
           CAST(sum(length(line)) OVER (PARTITION BY doc_id ORDER BY place) AS BIGINT) AS finish
    FROM lines
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY normal ORDER BY doc_id, place) > 1 AS is_repeat
    FROM located WHERE normal <> ''
), passages AS (
    SELECT doc_id, min(finish - length(line)) AS start, max(finish) AS "end"
    FROM (SELECT *, count_if(NOT is_repeat) OVER (PARTITION BY doc_id ORDER BY place) AS run FROM marked)
    WHERE is_repeat GROUP BY doc_id, run
), kept AS (
    SELECT doc_id, string_agg(line, '' ORDER BY place) AS rest FROM located
    WHERE NOT EXISTS (FROM passages WHERE passages.doc_id = located.doc_id AND finish > start AND finish <= "end")
    GROUP BY doc_id
), cuts AS (
    SELECT doc_id, list({'start': start, 'end': "end"} ORDER BY start) AS removed, sum("end" - start) AS chars
    FROM passages GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, coalesce(removed, []) AS removed,
       CAST(coalesce(chars, 0) AS BIGINT) AS n_removed_chars
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""
