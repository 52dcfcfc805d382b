"""Reference SQL (DuckDB dialect) for mail queries that need no text decoding.

Views are named after the tables (``mail_files``, ``mail_folders``).
"""

from __future__ import annotations

DUPLICATE_DELIVERIES = """
WITH named AS (
    SELECT path, split_part(path, '/', 1) AS folder,
           regexp_extract(path, '[^/]*$') AS name
    FROM mail_files
),
mail AS (
    SELECT n.path, n.folder, f.label, regexp_extract(n.name, '[^.]*$') AS digest
    FROM named n LEFT JOIN mail_folders f ON f.folder = n.folder
    WHERE regexp_matches(n.name, '^[0-9]')
),
repeated AS (
    SELECT digest, count(*)::BIGINT AS copies,
           count(DISTINCT coalesce(label, ''))::BIGINT AS n_classes
    FROM mail GROUP BY digest HAVING count(*) > 1
)
SELECT m.digest, m.path, m.folder, m.label, r.copies, r.n_classes
FROM mail m JOIN repeated r USING (digest)"""
