"""Independent DuckDB reference SQL for the results of ``queries``, or the parts that can be computed exactly."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

HOST_QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host, coalesce(text, '') AS body,
           {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM tokens WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n_covered
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS word_no FROM repeated) GROUP BY row_no
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT host, count(*) AS n_docs, count_if(base_failed) AS n_failed
    FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(n_failed / n_docs) OVER () AS mean, avg(1 / n_docs) OVER () AS noise,
           var_samp(n_failed / n_docs) OVER () AS spread
    FROM hosts
), rates AS (
    SELECT host,
           CASE WHEN spread > 0 THEN spread / (mean * (1 - mean)) - noise ELSE 0 END AS excess,
           CASE WHEN excess > 0 THEN least(greatest((1 - noise) / excess - 1, 2), 1e6)
                ELSE 1e6 END AS strength,
           (n_failed + strength * mean) / (n_docs + strength) AS host_rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate, 0) <= 0.5 AS kept, host, host_rate
FROM measured LEFT JOIN rates USING (host)
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings)
SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.embedding, other.embedding) AS score
FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id) <= 20
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
