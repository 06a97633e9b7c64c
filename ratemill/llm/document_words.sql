SELECT doc_id, ifnull(text, '') AS text, regexp_extract_all(ifnull(text, ''), '[^ \t-\r]+') AS words FROM documents
