-- Expression: the characters that are trimmed from source values.
' ' || chr(9) || chr(13) || chr(10) || chr(160)
