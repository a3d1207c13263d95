"""Writers: full refresh, dated snapshots with per-date replacement, appends and JSON documents."""
