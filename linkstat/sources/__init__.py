"""Readers for registry tables and delivered files, and table writers."""

from linkstat.sources.registry import (
    MUNICIPIO_COLUMNS,
    PRESTADOR_COLUMNS,
    read_municipios,
    read_prestadores,
    read_table,
    table_path,
)
from linkstat.sources.sinks import materialize, work_path, write_report, write_table

__all__ = [
    "MUNICIPIO_COLUMNS",
    "PRESTADOR_COLUMNS",
    "materialize",
    "read_municipios",
    "read_prestadores",
    "read_table",
    "table_path",
    "work_path",
    "write_report",
    "write_table",
]
