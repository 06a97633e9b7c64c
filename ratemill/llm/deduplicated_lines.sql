WITH lines AS (
    SELECT
        *,
        translate(
            trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM documents, unnest(string_split(ifnull(text, ''), chr(10))) WITH ORDINALITY AS split (line, position)
),
owners AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (owner <> doc_id) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY position) FILTER (ifnull(owner, doc_id) = doc_id), ''))
        AS kept_sha256
FROM lines LEFT JOIN owners USING (key)
GROUP BY doc_id
