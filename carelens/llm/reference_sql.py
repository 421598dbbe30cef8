"""Reference statements for text operators, over the table ``documents``.

Each states an operator's result in plain SQL (DuckDB), for tests.
"""

#: Result of ``queries.middles_to_fill``.
MIDDLES_TO_FILL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('42:' || doc_id) AS digest FROM documents
), units AS (
    SELECT doc_id, text,
        regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        ('0x' || digest[1:8])::BIGINT AS h1, ('0x' || digest[9:16])::BIGINT AS h2,
        ('0x' || digest[17:24])::BIGINT AS h3, ('0x' || digest[25:32])::BIGINT AS h4
    FROM drawn
), cut AS (
    SELECT *, len(units) AS n,
        least(h1 % (len(units) + 1), h2 % (len(units) + 1)) AS low,
        greatest(h1 % (len(units) + 1), h2 % (len(units) + 1)) AS high
    FROM units
), parts AS (
    SELECT doc_id, text, n,
        array_to_string(units[1:low], '') AS prefix,
        array_to_string(units[low + 1:high], '') AS middle,
        array_to_string(units[high + 1:], '') AS suffix,
        CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') OR h3 % 100 >= 50
                THEN 'plain'
            WHEN h4 % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

#: Result of ``queries.common_phrases``.
COMMON_PHRASES = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), starts AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM worded
), counted AS (
    SELECT lang, array_to_string(w[i:i + m - 1], ' ') AS phrase, m, count(*) AS f
    FROM starts, (SELECT unnest([1, 2, 3, 4]) AS m) WHERE i + m - 1 <= len(w)
    GROUP BY ALL
), sizes AS (
    SELECT lang, sum(f) AS n FROM counted WHERE m = 1 GROUP BY lang
), candidates AS (
    SELECT lang, phrase, m, f AS a, string_split(phrase, ' ') AS w FROM counted WHERE m > 1 AND f >= 30
), cuts AS (
    SELECT c.lang, c.phrase, c.a, k, x.f AS l, y.f AS r, (2000000::HUGEINT * c.a) // (x.f + y.f) AS score
    FROM (SELECT *, unnest(range(1, m)) AS k FROM candidates) c
    JOIN counted x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[1:k], ' ')
    JOIN counted y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[k + 1:], ' ')
), weakest AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_parts AS (
    SELECT lang, a, array_to_string(w[i:i + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, m - size + 2)) AS i FROM (SELECT *, unnest(range(2, m)) AS size FROM candidates))
), ranked AS (
    SELECT w.*, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
    FROM weakest w
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_parts p WHERE p.lang = w.lang AND p.phrase = w.phrase AND 100 * p.a >= 80 * w.a)
)
SELECT lang, rank, phrase, a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN sizes USING (lang) WHERE rank <= 2000
"""
