"""DuckDB equivalents of the reports in ``queries`` that can be expressed in plain SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT id, unnest(range(greatest(len(words) - 2, 0))) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda n: words[n : n + 2])) AS three_words
    FROM texts
), repeats AS (
    SELECT id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY id, three_words) > 1), range(3) AS steps(step)
    GROUP BY id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        trim(regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS spaced,
        if(regexp_matches(line, '\p{L}'), regexp_replace(spaced, '\p{N}+', '0', 'g'), spaced) AS plain
    FROM (SELECT id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM texts)
), judged AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, plain) AS holders,
        count(DISTINCT digest) FILTER (plain != '') OVER (PARTITION BY source) AS host_texts,
        plain != '' AND (holders > 20 OR holders >= 3 AND holders > 0.3 * host_texts) AS removed
    FROM lines
), line_totals AS (
    SELECT id, count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines, sum(if(removed, line_words, 0))::BIGINT AS n_removed_words
    FROM judged
    GROUP BY id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM texts JOIN line_totals USING (id) LEFT JOIN repeats USING (id)
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda n: words[n : n + size - 1])) AS words
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), contained AS (
    SELECT lang, words[start : start + size - 1] AS part, max(f) AS longer
    FROM counts, range(1, 4) AS starts(start), range(2, 4) AS sizes(size)
    WHERE size < len(words) AND start + size - 1 <= len(words)
    GROUP BY ALL
), scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored ANTI JOIN contained ON contained.lang = scored.lang AND part = words AND 100 * longer >= 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
