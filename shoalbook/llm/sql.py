"""DuckDB queries for the parts of the corpus jobs' output that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_COUNTS = rf"""
    WITH texts AS (
        SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
            list_filter(string_split(coalesce(text, ''), chr(10)),
                        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    places AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT n, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
        FROM places WINDOW text AS (PARTITION BY n ORDER BY place)),
    repeated AS (
        SELECT n, place FROM windows
        QUALIFY count(*) OVER (PARTITION BY n, word, second, third) > 1),
    covered AS (
        SELECT n, count(DISTINCT place) AS repeats
        FROM (SELECT n, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY n)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (n)"""
