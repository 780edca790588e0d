SELECT min(doc_id) AS first_doc_id, count(*) AS row_count, length(text) AS text_length
FROM documents
GROUP BY text
HAVING count(*) > 1
