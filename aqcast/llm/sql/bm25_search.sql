WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term
        FROM documents
    )
    GROUP BY ALL
), corpus AS (
    SELECT count(*) AS n, (SELECT sum(tf) FROM counts) / count(*) AS mean_length FROM documents
), postings AS (
    SELECT doc_id, term,
        ln((n + 1) / (count(*) OVER (PARTITION BY term) + 0.5)) * tf * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * sum(tf) OVER (PARTITION BY doc_id) / mean_length)) AS impact
    FROM counts, corpus
), scores AS (
    SELECT query.doc_id AS query_id, postings.doc_id, round(sum(query.tf * impact), 6) AS score
    FROM counts query JOIN postings USING (term)
    WHERE query.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
