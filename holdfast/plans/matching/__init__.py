"""Executive search: candidate profile indexing, retrieval, and ranking of scored matches."""
