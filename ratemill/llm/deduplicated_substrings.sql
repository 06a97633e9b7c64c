-- uses: document_words
WITH runs AS (
    SELECT doc_id, position, word, list(word) OVER ahead AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM document_words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(is_seen) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS goes
    FROM (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_seen FROM runs)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
