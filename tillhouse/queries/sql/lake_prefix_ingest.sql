SELECT object_key[length('raw/sales/') + 1:] AS relative_path, length(hex(body)) // 2 AS size_bytes,
       sha256(body) AS sha256, modified_at
FROM lake_objects
WHERE starts_with(object_key, 'raw/sales/') AND NOT ends_with(object_key, '/')
