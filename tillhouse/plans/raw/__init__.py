"""Raw layer maintenance: promotion, safe appends, compaction and current state."""
