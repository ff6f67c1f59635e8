"""Reading raw feeds and storing table snapshots."""
