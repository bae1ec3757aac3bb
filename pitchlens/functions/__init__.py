"""Column-level building blocks: vocabularies, ids, times, strict JSON and statistics."""
