SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size
FROM documents
