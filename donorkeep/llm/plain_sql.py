"""Brute-force DuckDB reference SQL for the queries with exact results, run against views of the input tables."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT own.doc_id, theirs.doc_id AS other
    FROM shingles own JOIN shingles theirs ON own.shingle = theirs.shingle AND own.doc_id != theirs.doc_id
    JOIN sizes a ON a.doc_id = own.doc_id JOIN sizes b ON b.doc_id = theirs.doc_id
    GROUP BY own.doc_id, theirs.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS relative FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = relative
)
SELECT doc_id, n_shingles,
    (SELECT min(relative) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part != 0]) > 0
), links AS MATERIALIZED (
    SELECT own.vec_id, theirs.vec_id AS other
    FROM usable own JOIN usable theirs ON own.label = theirs.label AND len(own.vector) = len(theirs.vector)
    WHERE own.vec_id != theirs.vec_id AND list_cosine_similarity(own.vector, theirs.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS relative FROM embeddings
    UNION SELECT reached.vec_id, other FROM reached JOIN links ON links.vec_id = relative
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(relative) AS component_id, min(relative) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
