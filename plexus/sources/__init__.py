"""Readers for raw line formats and parquet tables, and writers."""

from plexus.sources.sinks import preview, read_exact_text, write_csv, write_table, write_text
from plexus.sources.tables import read_table, table_path
from plexus.sources.text_formats import (
    read_adjacency,
    read_businesses,
    parse_film_lines,
    parse_rating_lines,
    parse_tag_lines,
    read_item_matrix,
    read_movies,
    read_profiles,
    read_ratings,
    read_reviews,
    read_tags,
)

__all__ = [
    "read_adjacency", "read_businesses", "parse_film_lines", "parse_rating_lines", "parse_tag_lines", "read_item_matrix", "read_movies",
    "read_profiles", "read_ratings", "read_reviews", "read_tags",
    "preview", "read_exact_text", "read_table", "table_path", "write_csv", "write_table", "write_text",
]
