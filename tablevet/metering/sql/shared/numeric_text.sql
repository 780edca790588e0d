is_numeric_text(pattern) AS (VALUES (' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
