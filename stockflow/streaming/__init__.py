"""Following a feed of whole-table inventory snapshots.

Each published snapshot replaces the previous one. A manifest line announces
it (id, time, path, header). The batch functions in ``snapshots`` compute
everything about a set of snapshots; ``stream`` runs them as a Structured
Streaming job over the manifest, keeping its state in tables partitioned by
snapshot id so that replays overwrite instead of duplicating.
"""
