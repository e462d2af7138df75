"""Sources: stages of staged files, read from real files or from tables of lines."""

from wharf.sources.stage import (
    STAGE_COLUMNS,
    list_objects,
    list_stage,
    select_files,
    stage_from_files,
    stage_from_table,
)

__all__ = [
    "STAGE_COLUMNS",
    "list_objects",
    "list_stage",
    "select_files",
    "stage_from_files",
    "stage_from_table",
]
