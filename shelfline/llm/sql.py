"""Reference DuckDB queries for the jobs that can be expressed in SQL. Tests compare job output against these."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, range(1, 6) sizes(size)
), frequent AS MATERIALIZED (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences GROUP BY lang, phrase, size HAVING f >= 100
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, size)) AS k FROM frequent whole
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = whole.lang AND longer.f = whole.f AND longer.size > whole.size
          AND contains(' ' || longer.phrase || ' ', ' ' || whole.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(cuts.words[:k], ' ')
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(cuts.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), sized AS (
    SELECT *, CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained,
        CASE role WHEN 'system' THEN 11 WHEN 'user' THEN 13 WHEN 'assistant' THEN 11 ELSE 19 + length(role) END
        + length(text) + len(regexp_extract_all(role || ' ' || text,
            '\[\\*(/?(SYS|INST|ROLE)|REPLY|TEXT)\]|<\\*(/s|\|endoftext\|)>')) AS chars
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY turn NULLS FIRST, role, text)) AS loss_sha256,
    sum(chars)::BIGINT AS formatted_chars
FROM sized GROUP BY conv_id
"""
