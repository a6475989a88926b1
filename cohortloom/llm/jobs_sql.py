"""DuckDB reference queries for the jobs in :mod:`cohortloom.llm.jobs` that can be expressed in SQL."""

_COMPONENTS = """
reached (id, other) AS (
    SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
), components AS (SELECT id, min(other) AS component FROM reached GROUP BY 1)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
       coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY 1
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), {_COMPONENTS}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""
