"""DuckDB equivalents of the report columns in ``queries`` that can be expressed in SQL."""

_WORDS = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

# Bitwise CRC-32 of doc_id cast to a string. 3988292384 is the reflected generator polynomial.
_ID_CHECKSUM = """
xor(4294967295, list_reduce(
    [4294967295] || flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)]
                             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)))"""

UNIGRAM_SCORES = f"""
WITH folded AS MATERIALIZED (
    SELECT doc_id, text, {_ID_CHECKSUM} % 5 = 1 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest({_WORDS} || ['']) AS token FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, total
"""

# Water-filling: sources hit their cap in order of size / weight. Assuming any prefix is capped
# never overestimates the target per unit of weight, so the maximum over all prefixes is exact.
SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER so_far - weight)) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
