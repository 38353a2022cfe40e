SELECT prefix, object_key[length(prefix) + 1:] AS relative_path, length(hex(body)) // 2 AS size_bytes, modified_at
FROM lake_objects
JOIN (VALUES (''), ('raw/sales'), ('raw/sales/'), ('raw/returns/')) AS prefixes(prefix)
    ON starts_with(object_key, prefix)
WHERE NOT ends_with(object_key, '/')
