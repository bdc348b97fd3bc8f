"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Brute force, intended for small tables."""

PAGE_RECORDS = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
               unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string(list_transform(
               range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * n + 1, 5))::INT]
           ), '') AS payload_digest,
           CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM payloads
"""

DUPLICATE_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda n: words[n + 1:n + 5])) AS shingle
        FROM worded WHERE len(words) > 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT one.doc_id AS a, other.doc_id AS b
        FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY a, b, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS member FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON member = a
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id, size
"""
