SELECT *, 'migration' AS git_sha, 'file:' || left(sha256(file_path), 32) AS run_id
FROM (${file_provenance})
