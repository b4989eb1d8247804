"""DuckDB equivalents of the text queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

# Connected components of ``items(id)``. ``links(id, other)`` must list edges in both directions.
_COMPONENTS = """reached(id, origin) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.other, origin FROM reached JOIN links USING (id) WHERE origin < links.other),
components AS (
    SELECT id, min(origin) AS component_id,
        (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE items AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM items JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components"""
