"""Reading and writing tables: scans, published versions, cursors, snapshots, the feed."""
