"""Inputs: the given bronze tables and the raw CSV extract lines."""

from tierhouse.sources.extracts import ENTITIES, judged, judged_rows, parse_entity, parse_extracts, quarantined, typed_rows
from tierhouse.sources.files import read_extract_files
from tierhouse.sources.tables import read_bronze, read_table

__all__ = ["read_extract_files", "ENTITIES", "judged", "judged_rows", "parse_entity", "parse_extracts", "quarantined", "read_bronze", "read_table", "typed_rows"]
