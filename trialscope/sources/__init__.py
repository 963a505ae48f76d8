"""Table readers, CSV exports and SQL views."""

from trialscope.sources.csv_files import infer_csv_schema, read_csv, read_export_csv, write_csv
from trialscope.sources.tables import (
    condition_synonyms,
    export_files,
    field_domains,
    read_table,
    table_path,
    trial_export,
)
from trialscope.sources.views import define_view, register

__all__ = [
    "condition_synonyms",
    "define_view",
    "export_files",
    "field_domains",
    "infer_csv_schema",
    "read_csv",
    "read_export_csv",
    "read_table",
    "register",
    "table_path",
    "trial_export",
    "write_csv",
]
