"""Brute-force DuckDB reference SQL for the corpus queries. Suitable for small tables only."""

# Connected components. Requires preceding CTEs `nodes` (with an `id`) and bidirectional `links`.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS parts
    FROM documents
),
words AS (
    SELECT id, len(parts) AS total, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(total - 4, 1)
),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
intersections AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT i.id, other
    FROM intersections i JOIN nodes a ON a.id = i.id JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY ALL
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, start, 5))::INT + 1, 1)
        FOR start IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = holder, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to,
    nullif(ltrim(replace(replace(url, E'\r', '%0D'), E'\n', '%0A'), E' \t'), '') AS target_uri
FROM payloads
"""
