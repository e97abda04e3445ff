"""DuckDB reference queries for the parts of the corpus reports that need no model or hashing."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_COUNTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w
        || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM placed WINDOW w AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM windows WHERE five IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, five) > 1),
covered AS (
    SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(5) t(step) GROUP BY row),
lines AS (
    SELECT row, list_filter(string_split(body, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM docs)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs JOIN lines USING (row) LEFT JOIN covered USING (row)"""

# Water-filling: sources reach their cap in order of size / weight, so the words per unit of weight
# are the maximum of remaining budget / remaining weight over every number of capped sources.
SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS per_weight
    FROM sources
    WINDOW fuller AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(per_weight) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""
