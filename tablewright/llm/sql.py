"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest(list_transform(
               range(1, len(words) - size + 2),
               lambda i: array_to_string(words[i:i + size - 1], ' ')
           )) AS passage
    FROM texts, lengths
    WHERE NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows b USING (passage)
    WHERE b.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 1000 AND page_id < latest, latest, NULL) AS refers_to
FROM payloads
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(
               coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS text
    FROM documents
), uses AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses
    GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER
           AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
"""
