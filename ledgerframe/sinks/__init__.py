"""Writing tables safely: staged replacement, month replacement, evolving appends, backups."""
