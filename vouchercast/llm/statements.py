"""DuckDB reference queries for results expressible in SQL, over views named after the tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split
),
passages AS (
    SELECT doc_id, place, md5(array_to_string(words[place:place + 49], ' ')) AS passage
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 48)) AS place FROM split)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (SELECT *, min(doc_id) OVER (PARTITION BY passage) AS first_id FROM passages)
    WHERE first_id < doc_id
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' end')) AS token FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS_SQL = _LOWER_WORDS_SQL.replace(
    r"\x20\x09-\x0D", r"\x00-\x2F\x3A-\x60\x7B-\x7F"
)

# DuckDB has no CRC-32, so this query needs a ``checksums`` lookup table of (``word``, ``crc``).
IMPORTANCE_RESAMPLING_SQL = f"""
WITH own AS (
    SELECT doc_id, crc % 10000 AS bucket
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS_SQL}) AS word FROM documents)
    JOIN checksums USING (word)
),
wanted AS (
    SELECT crc % 10000 AS bucket
    FROM (SELECT unnest({_ALPHANUMERIC_WORDS_SQL}) AS word FROM benchmark) JOIN checksums USING (word)
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (coalesce(t, 0) + 1)::DOUBLE * (SELECT count(*) + 10000 FROM own)
        / ((s + 1)::DOUBLE * (SELECT count(*) + 10000 FROM wanted))
    )) AS gain
    FROM (SELECT bucket, count(*) AS s FROM own GROUP BY bucket)
    LEFT JOIN (SELECT bucket, count(*) AS t FROM wanted GROUP BY bucket) USING (bucket)
),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN own USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""
