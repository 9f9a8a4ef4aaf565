WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS copy, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, 0, item_id, max(text) FROM benchmark GROUP BY item_id
), occurrences AS (
    SELECT is_item, copy, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT copy, id AS doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT copy) AS n_documents, sum(tf) AS n_terms FROM counts
), postings AS (
    SELECT copy, doc_id, term, tf,
           floor(1000 * ln((2 * n_documents + 2)
                           / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           50 + (50 * sum(tf) OVER (PARTITION BY copy) * n_documents) // n_terms AS norm
    FROM counts, corpus
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE is_item)
    JOIN postings USING (term)
    GROUP BY item_id, copy, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
