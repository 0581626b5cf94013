-- Landed .zip archives with path, size and modification time.
SELECT path, length, modification_time FROM trip_archives WHERE lower(path) LIKE '%.zip'
