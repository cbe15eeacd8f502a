"""Table loading, file formats, stored tables and the job work area."""
from tessera.sources.storage import new_work_path, work_root
from tessera.sources.tables import read_table, register_table, save_table, table_profile

__all__ = [
    "new_work_path",
    "read_table",
    "register_table",
    "save_table",
    "table_profile",
    "work_root",
]
