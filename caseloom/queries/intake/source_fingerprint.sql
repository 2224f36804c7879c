-- Each file's size and hash, and the first path with the same bytes.
SELECT file_path, octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256,
  left(sha256(file_bytes), 8) AS hash8,
  first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY landed_at, file_path) AS first_path
FROM inbox_files WHERE NOT is_folder AND file_bytes IS NOT NULL
