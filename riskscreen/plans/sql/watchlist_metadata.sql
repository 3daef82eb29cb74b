-- Expected rows of watchlist_metadata, stated in SQL.
SELECT watchlist_id,
    coalesce(metadata.version, '—') AS version,
    coalesce(metadata.last_updated, '—') AS last_updated,
    coalesce(array_to_string(metadata.sources, ', '), '') AS sources,
    published_at
FROM watchlists
