-- Expression: the normalized form of the column `session_id`.
nullif(upper(replace(trim(session_id, {{padding}}), 'ß', 'ss')), '')
