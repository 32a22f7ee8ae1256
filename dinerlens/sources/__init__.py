"""Reading and writing: Parquet tables, JSON Lines, CSV, image files, manifests, snapshots."""
