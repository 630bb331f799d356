"""DuckDB reference implementations of :mod:`echopost.llm.queries`, used to cross-check results.

They compare all pairs, so they are only suitable for small tables. They assume ids are unique and non-null.
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
), judged AS (
    SELECT *, content <> '' AND line_pages >= 5 AND line_pages / site_pages > 0.02 AS dropped FROM counted
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS text,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE directed AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM directed one JOIN directed other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

# Each group of ten hex digits in the digest maps to eight base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, min(page_id) OVER (PARTITION BY payload) AS first_id,
        [('0x' || part)::BIGINT FOR part IN regexp_extract_all(sha1(payload), '.{10}')] AS parts
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(parts[i // 8 + 1] >> (35 - i % 8 * 5)) % 32 + 1] FOR i IN range(32)], ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM digested
"""

DOCUMENT_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.doc_id, partner FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
